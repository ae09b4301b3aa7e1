"""Deduplicate streaming messages across micro-batches."""

from pyspark.sql import DataFrame

from bagframe.sources.keyed_table import KeyedTable
from bagframe.sources.workspace import checkpoint


def deduplicate_messages(
    messages: DataFrame, batch_id: int, output_dir: str
) -> DataFrame:
    """Deduplicate by ``message_id`` within the batch and against all earlier batches, however late a duplicate is.

    Seen IDs are persisted in the ``<output_dir>/seen`` table rather than held in executor state. IDs increase over
    time, so each batch reads only the few range partitions that cover its IDs.
    """
    seen_ids = KeyedTable(
        messages.sparkSession,
        f"{output_dir}/seen",
        ["message_id"],
        ranged_by="message_id",
    )
    new_messages = checkpoint(messages.dropDuplicates(["message_id"]))
    if batch_id > 0:
        duplicate_ids = seen_ids.read_matching(
            new_messages.select("message_id"), through=batch_id - 1
        )
        new_messages = checkpoint(
            new_messages.join(duplicate_ids, "message_id", "left_anti")
        )
    seen_ids.upsert(new_messages.select("message_id"), batch_id)
    return new_messages
