"""Streaming reports on survey records and model scores. No watermark is set, so late data is always counted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, try_divide

from bagframe.evaluation import metrics
from bagframe.functions.classes import class_code, class_counts
from bagframe.sources.keyed_table import KeyedTable
from bagframe.sources.tables import stream_table
from bagframe.sources.workspace import resolve_output_dir
from bagframe.streaming.deduplication import deduplicate_messages
from bagframe.streaming.runner import process_available_batches, upsert_report

# A record is incomplete if any of these columns is null, and late if it took longer than a day to arrive.
REQUIRED_COLUMNS = ("bag_id", "education_num", "hours_per_week", "capital_gain")
SECONDS_PER_DAY = 24 * 60 * 60


def aggregate_daily_totals(messages: DataFrame) -> DataFrame:
    """Compute counts and sums per UTC interview date, regardless of the session time zone.

    The totals are additive across batches.
    """
    day_expr = f"date_from_unix_date(int(floor(unix_seconds(coalesce(recorded_at, received_at)) / {SECONDS_PER_DAY})))"
    delay_expr = "unix_micros(received_at) - unix_micros(recorded_at)"
    is_incomplete = " or ".join(f"{column} is null" for column in REQUIRED_COLUMNS)
    return (
        messages.withColumn("y", class_code())
        .groupBy(expr(f"{day_expr} as survey_day"))
        .agg(
            count("*").alias("n_messages"),
            *class_counts(),
            expr(f"count_if({delay_expr} > {SECONDS_PER_DAY * 10**6}) as n_late"),
            expr(f"count_if({is_incomplete}) as n_incomplete"),
            F.sum("capital_gain").alias("total_gain"),
            count("capital_gain").alias("n_gains"),
            expr("count_if(capital_gain = 0) as n_zero_gains"),
        )
    )


def stream_daily_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a daily data profile of the survey feed. Redelivered messages are counted only once."""
    output_dir = resolve_output_dir(spark, output_dir, "daily-profile")
    report = KeyedTable(spark, f"{output_dir}/report", ["survey_day"])

    def process_batch(messages: DataFrame, batch_id: int) -> None:
        daily_df = aggregate_daily_totals(
            deduplicate_messages(messages, batch_id, output_dir)
        )
        if batch_id > 0:
            existing_df = report.read_matching(
                daily_df.select("survey_day"), through=batch_id - 1
            ).select(daily_df.columns)
            daily_df = (
                daily_df.union(existing_df)
                .groupBy("survey_day")
                .agg(*(F.sum(name).alias(name) for name in daily_df.columns[1:]))
            )
        mean_gain = try_divide("total_gain", "n_gains")
        zero_share = col("n_zero_gains") / col("n_messages")
        report.upsert(
            daily_df.withColumns(
                {"mean_capital_gain": mean_gain, "zero_gain_share": zero_share}
            ),
            batch_id,
        )

    input_columns = (
        "message_id",
        "recorded_at",
        "received_at",
        "label",
        *REQUIRED_COLUMNS,
    )
    process_available_batches(
        stream_table(spark, data_dir, "survey_feed").select(*input_columns),
        output_dir,
        process_batch,
    )
    return report.read().drop("total_gain", "n_gains", "n_zero_gains")


def stream_f1_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each model's F1 as its scores are logged, and flag whether it meets the targets.

    The streaming state is the nine confusion matrix counts per model.
    """
    metrics_df = metrics.score(
        metrics.get_valid_predictions(stream_table(spark, data_dir, "holdout_scores")),
        ["model"],
    )
    meets_targets = f"macro_f1 > {metrics.TARGET_MACRO_F1}D and f1_lower > {metrics.TARGET_LOWER_F1}D as meets_targets"
    report = metrics_df.selectExpr(
        "model", "n_rows", "confusion", *metrics.F1_COLUMNS, meets_targets
    )
    return upsert_report(
        report, resolve_output_dir(spark, output_dir, "f1-monitor"), key="model"
    )
