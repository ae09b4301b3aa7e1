"""Materialize intermediate results in shared cluster storage so they survive executor loss."""

import atexit
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from bagframe.sources import files
from bagframe.sources.sinks import write_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_setup_lock = threading.Lock()
_active_writer_counts: Counter[SparkSession] = Counter()
_original_cleanup_settings: dict[SparkSession, str] = {}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset. It gets a temporary one that goes when Python ends.
    """
    sc = spark.sparkContext
    with _setup_lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        )
        if checkpoint_dir is None:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            temp_dir = tempfile.TemporaryDirectory(
                prefix="bagframe-", ignore_cleanup_errors=True
            )
            atexit.register(temp_dir.cleanup)
            checkpoint_dir = temp_dir.name
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def resolve_output_dir(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path for this run under the checkpoint directory."""
    return (
        output_dir
        or f"{get_checkpoint_dir(spark)}/bagframe/{job_name}-{uuid.uuid4().hex}"
    )


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame so its rows, partitioning and order stay stable."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files as soon as each query finishes instead of waiting for garbage collection."""
    with _setup_lock:
        _original_cleanup_settings.setdefault(
            spark, spark.conf.get(SHUFFLE_CLEANUP_CONFIG_KEY)
        )
        _active_writer_counts[spark] += 1
        spark.conf.set(SHUFFLE_CLEANUP_CONFIG_KEY, "true")
    try:
        yield
    finally:
        with _setup_lock:
            _active_writer_counts[spark] -= 1
            if not _active_writer_counts[spark]:
                del _active_writer_counts[spark]
                spark.conf.set(
                    SHUFFLE_CLEANUP_CONFIG_KEY, _original_cleanup_settings.pop(spark)
                )


class Scratch:
    """Context manager that materializes intermediate results in a temporary folder and deletes it on exit.

    Materializing a step truncates its lineage, gives it accurate size statistics and frees its upstream shuffle
    files, so a long pipeline needs only as much disk as its largest step.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = resolve_output_dir(spark, None, "scratch")

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_: object) -> None:
        fs, hadoop_path = files.resolve_hadoop_path(self._spark, self._folder)
        fs.delete(hadoop_path, True)

    def store(self, frame: DataFrame) -> DataFrame:
        """Materialize an intermediate result that is readable until the ``with`` block exits."""
        with _eager_shuffle_cleanup(self._spark):
            return write_table(frame, self._folder, uuid.uuid4().hex)

    def keep(self, frame: DataFrame) -> DataFrame:
        """Checkpoint a result so it remains readable after the ``with`` block exits."""
        with _eager_shuffle_cleanup(self._spark):
            return checkpoint(frame.select("*"))
