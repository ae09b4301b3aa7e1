"""Streaming jobs that maintain a household table from out-of-order member records and corrections.

A correction can retract a maximum or a distinct value, so incremental aggregation is not sufficient. Instead, the
latest record for each person is stored, and each micro-batch recomputes the affected households from those records.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from bagframe.concurrency import run_concurrently
from bagframe.domain import PERSON_KEY, PROBABILITY_COLUMNS
from bagframe.features.feature_sets import HOUSEHOLD_V3
from bagframe.features.households import aggregate_households
from bagframe.functions.classes import argmax_class
from bagframe.models.serving import SavedClassifier
from bagframe.operators.versions import messages_to_persons, get_latest_messages
from bagframe.sources.keyed_table import KeyedTable
from bagframe.sources.tables import read_train, stream_table
from bagframe.sources.workspace import checkpoint, resolve_output_dir
from bagframe.streaming.runner import process_available_batches

HOUSEHOLD_SIZE_COLUMNS = {"n_members": "n_rows", "declared_size": "bag_size_max"}
IS_COMPLETE_EXPR = "coalesce(n_members >= declared_size, false) as is_complete"

STREAMING_STATISTIC_COLUMNS = (
    "bag_education_mean",
    "bag_education_std",
    "bag_hours_mean",
    "bag_capital_gain_max",
    "bag_full_time_ratio",
    "bag_unique_occupations",
)


def upsert_households(
    feed: DataFrame, output_dir: str, aggregate_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Upsert the feed into the ``members`` and ``households`` tables, and return ``households``.

    ``aggregate_fn`` receives all members of the affected households and returns one row per household.
    """
    spark = feed.sparkSession
    members = KeyedTable(spark, f"{output_dir}/members", PERSON_KEY, ranged_by="bag_id")
    households = KeyedTable(
        spark, f"{output_dir}/households", ["bag_id"], ranged_by="bag_id"
    )

    def process_batch(messages: DataFrame, batch_id: int) -> None:
        latest_df = checkpoint(
            get_latest_messages(messages.selectExpr("*", f"{batch_id}L as arrived_in"))
        )
        if batch_id > 0:
            existing_df = members.read_matching(
                latest_df.select("bag_id"), through=batch_id - 1
            )
            latest_df = checkpoint(
                get_latest_messages(latest_df.unionByName(existing_df))
            )
        run_concurrently(
            spark,
            [
                lambda: members.upsert(
                    latest_df.filter(f"arrived_in = {batch_id}"), batch_id
                ),
                lambda: households.upsert(
                    aggregate_fn(messages_to_persons(latest_df)), batch_id
                ),
            ],
        )

    process_available_batches(feed, output_dir, process_batch)
    return households.read()


def stream_bag_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the current statistics for each household in the feed, and whether all its members have arrived."""

    def compute_statistics(persons: DataFrame) -> DataFrame:
        stats_df = aggregate_households(
            persons,
            HOUSEHOLD_SIZE_COLUMNS
            | {name: name for name in STREAMING_STATISTIC_COLUMNS},
        )
        return stats_df.selectExpr(
            "bag_id",
            *HOUSEHOLD_SIZE_COLUMNS,
            IS_COMPLETE_EXPR,
            *STREAMING_STATISTIC_COLUMNS,
        )

    input_columns = (
        "bag_size",
        "education_num",
        "hours_per_week",
        "capital_gain",
        "occupation",
    )
    feed = stream_table(spark, data_dir, "survey_feed").select(
        "message_id", "recorded_at", *PERSON_KEY, *input_columns
    )
    return upsert_households(
        feed,
        resolve_output_dir(spark, output_dir, "live-households"),
        compute_statistics,
    )


def stream_bag_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict the class of each complete household in the feed, rescoring it whenever a member is corrected.

    The classifier is trained on the first run with this ``model_dir`` and then reused, so all batches are scored by
    the same model. It is fitted on the training set and never sees the feed's labels.
    """
    output_dir = resolve_output_dir(spark, output_dir, "live-predictions")
    classifier = SavedClassifier.load_or_train(
        spark,
        model_dir or f"{output_dir}/classifier",
        HOUSEHOLD_V3,
        partial(read_train, spark, data_dir),
    )

    def classify(persons: DataFrame) -> DataFrame:
        member_counts = aggregate_households(
            persons, HOUSEHOLD_SIZE_COLUMNS
        ).selectExpr("bag_id", "n_members", IS_COMPLETE_EXPR)
        return member_counts.join(classifier.score(persons), "bag_id").withColumn(
            "y_pred", argmax_class()
        )

    feed = stream_table(spark, data_dir, "survey_feed").drop("label")
    complete_df = upsert_households(feed, output_dir, classify).filter("is_complete")
    return complete_df.select("bag_id", "n_members", *PROBABILITY_COLUMNS, "y_pred")
