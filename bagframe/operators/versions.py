"""Deduplicate survey feed messages to the latest version of each person's record."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, desc_nulls_last

from bagframe.domain import PERSON_KEY
from bagframe.operators.ordering import top_k_per_group

HAS_PERSON_KEY = " and ".join(f"{column} is not null" for column in PERSON_KEY)


def get_latest_messages(messages_df: DataFrame) -> DataFrame:
    """Return the latest message per person by ``recorded_at`` (nulls are oldest), then by highest ``message_id``.

    Arrival order and duplicate deliveries do not affect the result. Messages with a null person key are dropped.
    """
    newest_first = [desc_nulls_last("recorded_at"), desc("message_id")]
    return top_k_per_group(
        messages_df.filter(HAS_PERSON_KEY), PERSON_KEY, newest_first, 1
    ).drop("rank")


def messages_to_persons(messages_df: DataFrame) -> DataFrame:
    """Convert messages to person rows, using ``message_id`` as ``row_id`` instead of the position in a delivery."""
    return messages_df.withColumn("row_id", col("message_id"))
