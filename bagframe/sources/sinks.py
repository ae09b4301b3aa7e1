"""Write job outputs. Each output is a named subfolder of the output folder and is fully overwritten on rerun."""

from functools import partial

from pyspark.sql import DataFrame

from bagframe.concurrency import run_concurrently

# CSV with a header row, quotes escaped by doubling, and whitespace preserved.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# The fastest compression level already removes most of the redundancy in numeric columns.
FAST_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def write_table(
    frame: DataFrame, folder: str, name: str, compression: str | None = None
) -> DataFrame:
    """Write a DataFrame as Parquet and read it back, so downstream steps do not recompute it."""
    path = f"{folder}/{name}"
    frame.write.mode("overwrite").parquet(path, compression=compression)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def write_tables(folder: str, **tables: DataFrame) -> None:
    """Write multiple tables concurrently, using each keyword as the table name."""
    spark = next(iter(tables.values())).sparkSession
    run_concurrently(
        spark,
        [partial(write_table, frame, folder, name) for name, frame in tables.items()],
    )


def write_csv(frame: DataFrame, folder: str, name: str, gzipped: bool = False) -> None:
    """Write CSV with a header row, one file per partition."""
    frame.write.mode("overwrite").options(
        **CSV_DIALECT, **(FAST_GZIP if gzipped else {})
    ).csv(f"{folder}/{name}")
