"""File operations that the DataFrame API does not provide, for any file system that Spark supports."""

import hashlib
import json
from collections.abc import Callable
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

COMPLETION_MARKER = "_SUCCESS"


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has a ``_SUCCESS`` marker, indicating a completed write."""
    return exists(spark, f"{folder}/{COMPLETION_MARKER}")


def run_stage_once(
    spark: SparkSession, folder: str, fill: Callable[[], object]
) -> None:
    """Call ``fill`` to write the folder and then mark it complete, unless a previous run already completed it."""
    if not is_complete(spark, folder):
        fill()
        fs, marker_path = resolve_hadoop_path(spark, f"{folder}/{COMPLETION_MARKER}")
        fs.create(marker_path).close()


def latest_version(spark: SparkSession, folder: str) -> int | None:
    """Return the highest version among the complete ``version=<number>`` subfolders, or None if there are none."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return None
    name_parts = (
        status.getPath().getName().partition("version=")
        for status in fs.listStatus(hadoop_path)
    )
    versions_desc = sorted(
        (int(suffix) for _, _, suffix in name_parts if suffix.isdigit()), reverse=True
    )
    return next(
        (
            version
            for version in versions_desc
            if is_complete(spark, f"{folder}/version={version}")
        ),
        None,
    )


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    return sorted(
        status.getPath().getName()
        for status in fs.listStatus(hadoop_path)
        if status.isDirectory()
    )


def write_json(spark: SparkSession, path: str, content: object) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(json.dumps(content).encode())


def read_json(spark: SparkSession, path: str) -> dict:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())


def fingerprint(spark: SparkSession, path: str, *settings: object) -> str:
    """Return a short hash of the settings and each file's path, size and modification time. Contents are not read."""
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    metadata_hash = listing.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]
    return hashlib.sha256(
        json.dumps([path, metadata_hash, settings], sort_keys=True).encode()
    ).hexdigest()[:16]
