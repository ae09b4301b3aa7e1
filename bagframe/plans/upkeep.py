"""Incremental updates that upsert new and corrected feed records into the person and household tables."""

from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from bagframe.domain import PERSON_KEY
from bagframe.features.households import aggregate_households
from bagframe.operators.joins import LookupTable
from bagframe.operators.ordering import top_k_per_group
from bagframe.operators.versions import (
    HAS_PERSON_KEY,
    messages_to_persons,
    get_latest_messages,
)
from bagframe.sources import files
from bagframe.sources.keyed_table import KeyedTable
from bagframe.sources.schemas import LABELLED_FIELDS
from bagframe.sources.sinks import write_table
from bagframe.sources.tables import read_table, read_train, resolve_table_path
from bagframe.sources.workspace import checkpoint, resolve_output_dir

MERGE_BATCHES = 3

REFRESHED_STATISTICS = (
    "n_rows",
    "bag_education_mean",
    "bag_education_std",
    "bag_hours_mean",
    "bag_capital_gain_mean",
    "bag_capital_gain_max",
    "bag_full_time_ratio",
    "bag_dependency_ratio",
)


def _training_fingerprint(spark: SparkSession, data_dir: str) -> str:
    return files.fingerprint(spark, resolve_table_path(spark, data_dir, "survey_train"))


def unchanged_persons(train: DataFrame) -> DataFrame:
    """Build the initial person table from the training data, keeping the highest ``row_id`` per person key."""
    persons = top_k_per_group(
        train.filter(HAS_PERSON_KEY), PERSON_KEY, [desc("row_id")], 1
    )
    provenance = (
        "'train' as source",
        "row_id as source_id",
        "'unchanged' as change",
        "timestamp(null) as recorded_at",
    )
    return persons.selectExpr(*LABELLED_FIELDS, *provenance)


def upsert_messages(table: KeyedTable, messages: DataFrame) -> None:
    """Upsert messages that are newer than the stored version, ignoring stale and replayed ones.

    The version check reads only the key and version columns of the partitions that hold the incoming keys.
    """
    incoming = checkpoint(
        get_latest_messages(messages).withColumnRenamed("message_id", "source_id")
    )
    existing = table.read_matching(incoming.select(*PERSON_KEY))
    versions = existing.selectExpr(
        *PERSON_KEY, "change as was", "struct(recorded_at, source_id) as stored_version"
    )
    updates = incoming.join(versions, list(PERSON_KEY), "left").filter(
        "was is null or was = 'unchanged' or struct(recorded_at, source_id) > stored_version"
    )
    change_expr = "if(was in ('unchanged', 'updated'), 'updated', 'inserted') as change"
    table.upsert(
        updates.selectExpr(
            *LABELLED_FIELDS,
            "'feed' as source",
            "source_id",
            change_expr,
            "recorded_at",
        )
    )


def _split_by_arrival_time(feed: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split the feed into batches that cover equal-length ``received_at`` intervals."""
    min_ts, max_ts = feed.selectExpr(
        "unix_micros(min(received_at))", "unix_micros(max(received_at))"
    ).first()
    if min_ts is None:
        return []
    boundaries = [
        min_ts + (max_ts + 1 - min_ts) * i // num_batches
        for i in range(num_batches + 1)
    ]
    return [
        feed.filter(
            f"received_at >= timestamp_micros({start}) and received_at < timestamp_micros({end})"
        )
        for start, end in pairwise(boundaries)
    ]


def merge_survey_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = MERGE_BATCHES,
) -> DataFrame:
    """Initialise the person table from the training data, upsert the feed in batches, and return the table.

    A rerun resumes from the existing table unless the training data has changed. Rows with a missing person key
    are written to ``quarantine``.
    """
    output_dir = resolve_output_dir(spark, output_dir, "merged-persons")
    train = read_train(spark, data_dir)
    feed = read_table(spark, data_dir, "survey_feed")
    all_records = train.selectExpr(
        "'train' as source", "row_id as source_id", *LABELLED_FIELDS
    ).unionByName(
        feed.selectExpr("'feed' as source", "message_id as source_id", *LABELLED_FIELDS)
    )
    write_table(
        all_records.filter(f"not ({HAS_PERSON_KEY})").distinct(),
        output_dir,
        "quarantine",
    )

    table = KeyedTable(spark, f"{output_dir}/persons", PERSON_KEY, ranged_by="bag_id")
    table.start(
        _training_fingerprint(spark, data_dir), partial(unchanged_persons, train)
    )
    for messages in _split_by_arrival_time(feed, batches):
        upsert_messages(table, messages)
    return table.read().drop("recorded_at")


def recompute_affected_households(train: DataFrame, feed: DataFrame) -> DataFrame:
    """Recompute statistics only for households in the feed, setting ``change`` to updated or inserted."""
    columns = ["row_id", *PERSON_KEY, "education_num", "hours_per_week", "capital_gain"]
    updates = checkpoint(
        messages_to_persons(get_latest_messages(feed)).select(*columns)
    )
    affected_ids = LookupTable.measure(updates.select("bag_id").distinct(), ["bag_id"])
    replaced_keys = LookupTable.measure(
        updates.selectExpr(*PERSON_KEY, "true as is_replaced"), PERSON_KEY
    )

    existing_members = checkpoint(
        replaced_keys.join(affected_ids.join(train.select(*columns), how="left_semi"))
    )
    members = (
        existing_members.filter("is_replaced is null")
        .select(*columns)
        .unionByName(updates)
    )
    existing_households = existing_members.selectExpr(
        "bag_id", "'updated' as change"
    ).distinct()
    recomputed = aggregate_households(members, REFRESHED_STATISTICS)
    return recomputed.join(existing_households, "bag_id", "left").fillna(
        "inserted", ["change"]
    )


def refresh_bag_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Initialise the household statistics table, upsert the households affected by the feed, and return the table."""
    output_dir = resolve_output_dir(spark, output_dir, "refreshed-households")
    train = read_train(spark, data_dir)
    table = KeyedTable(
        spark, f"{output_dir}/households", ["bag_id"], ranged_by="bag_id"
    )
    base_snapshot = table.start(
        _training_fingerprint(spark, data_dir),
        lambda: aggregate_households(train, REFRESHED_STATISTICS).withColumn(
            "change", lit("unchanged")
        ),
    )
    table.upsert(
        recompute_affected_households(
            train, read_table(spark, data_dir, "survey_feed")
        ),
        onto=base_snapshot,
    )
    return table.read()
