"""Helpers for running a streaming query until all available input has been processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from bagframe.sources.keyed_table import KeyedTable
from bagframe.sources.workspace import checkpoint


def process_available_batches(
    stream: DataFrame,
    output_dir: str,
    batch_fn: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> None:
    """Call ``batch_fn`` on each micro-batch of the data that has arrived since the last run.

    Offsets and state are checkpointed in ``<output_dir>/progress``. After a restart, the unfinished batch is replayed
    with the same ID and rows, so ``batch_fn`` must be idempotent: it must keep or overwrite its output for that ID.
    """
    query = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", f"{output_dir}/progress")
        .foreachBatch(batch_fn)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_report(aggregated_df: DataFrame, output_dir: str, key: str) -> DataFrame:
    """Upsert the updated rows of a streaming aggregation into ``<output_dir>/report``, and return that table."""
    report = KeyedTable(aggregated_df.sparkSession, f"{output_dir}/report", [key])
    # Spark only commits a batch's state if its rows are computed, so materialize them even if that version is already stored.
    process_available_batches(
        aggregated_df,
        output_dir,
        lambda batch_df, batch_id: report.upsert(checkpoint(batch_df), batch_id),
        mode="update",
    )
    return report.read()
