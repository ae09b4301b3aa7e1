"""Append-only streaming jobs that process each line or message once, independently of the others."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bagframe.domain import HIGH_CARDINALITY_COLUMNS, PERSON_KEY
from bagframe.features.feature_sets import SINGLE_RECORD
from bagframe.features.preprocessing import Preprocessor
from bagframe.operators.counts import repartition_small_input
from bagframe.operators.encoding import encoded_name
from bagframe.operators.versions import messages_to_persons
from bagframe.sources import deliveries, files
from bagframe.sources.sinks import write_table
from bagframe.sources.tables import file_stream_reader, read_train, stream_table
from bagframe.sources.workspace import resolve_output_dir
from bagframe.streaming.deduplication import deduplicate_messages
from bagframe.streaming.runner import process_available_batches

LINE_COUNT_EXPRS = {"n_lines": "count(*)"} | {
    f"n_{status}": f"count_if(status = '{status}')" for status in deliveries.STATUSES
}


def stream_ingest_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new CSV records to ``train``, ``test`` and ``quarantine``, and return the line counts per file.

    Reads the CSV files in ``deliveries`` if present, and otherwise falls back to the ``survey_lines`` table.
    """
    output_dir = resolve_output_dir(spark, output_dir, "streamed-ingest")
    if raw_dir := deliveries.find_raw_files_folder(spark, data_dir):
        stream = deliveries.with_file_metadata(file_stream_reader(spark).text(raw_dir))
    else:
        stream = stream_table(spark, data_dir, "survey_lines")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines = (
            deliveries.with_line_numbers(batch_df)
            if raw_dir
            else repartition_small_input(batch_df)
        )
        parsed_df = deliveries.parse_and_write_records(
            lines, output_dir, part=f"batch={batch_id}"
        )
        line_counts = parsed_df.groupBy("file_name").agg(
            *(F.expr(expr).alias(name) for name, expr in LINE_COUNT_EXPRS.items())
        )
        write_table(line_counts, output_dir, f"tally/batch={batch_id}")

    process_available_batches(stream, output_dir, process_batch)
    counts_by_batch = spark.read.parquet(f"{output_dir}/tally")
    return counts_by_batch.groupBy("file_name").agg(
        *(F.sum(name).alias(name) for name in LINE_COUNT_EXPRS)
    )


def stream_member_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the features of each new message to ``features``, and return that table.

    Encodings and clipping thresholds are fitted on the training set before the first message, and then frozen.
    """
    output_dir = resolve_output_dir(spark, output_dir, "member-features")
    state_dir = f"{output_dir}/state"
    if files.latest_version(spark, state_dir) is None:
        Preprocessor.fit(SINGLE_RECORD, read_train(spark, data_dir)).save(state_dir)
    preprocessor = Preprocessor.load(spark, state_dir)
    id_columns = ["message_id", *PERSON_KEY]

    def process_batch(messages: DataFrame, batch_id: int) -> None:
        persons = messages_to_persons(
            deduplicate_messages(messages, batch_id, output_dir)
        )
        features = preprocessor.transform(
            persons, carried=id_columns, fill=False
        ).selectExpr(
            *id_columns,
            "bigint(age)",
            "int(works_full_time)",
            *SINGLE_RECORD.capped,
            "log_capital_gain",
            *map(encoded_name, HIGH_CARDINALITY_COLUMNS),
        )
        write_table(features, output_dir, f"features/batch={batch_id}")

    feed = stream_table(spark, data_dir, "survey_feed").select(
        *id_columns, *SINGLE_RECORD.inputs
    )
    process_available_batches(feed, output_dir, process_batch)
    return spark.read.parquet(f"{output_dir}/features").drop("batch")
