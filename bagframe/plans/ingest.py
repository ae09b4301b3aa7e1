"""Ingest raw survey CSV files and export person records without the noise columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from bagframe.domain import NOISE_COLUMNS
from bagframe.operators.counts import repartition_small_input
from bagframe.sources import deliveries
from bagframe.sources.schemas import LABELLED_FIELDS
from bagframe.sources.sinks import write_csv
from bagframe.sources.tables import read_table, union_splits
from bagframe.sources.workspace import resolve_output_dir


def ingest_survey_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid records as typed ``train`` and ``test`` tables and malformed lines to ``quarantine``.

    Reads the CSV files in ``deliveries``, falling back to the ``survey_lines`` table. Returns every line
    that was not skipped, valid or malformed, with its parse status.
    """
    if raw_dir := deliveries.find_raw_files_folder(spark, data_dir):
        lines = deliveries.with_line_numbers(
            deliveries.with_file_metadata(spark.read.text(raw_dir))
        )
    else:
        lines = repartition_small_input(read_table(spark, data_dir, "survey_lines"))
    parsed_df = deliveries.parse_and_write_records(
        lines, resolve_output_dir(spark, output_dir, "ingest")
    )
    records = parsed_df.filter(col("status") != deliveries.SKIPPED)
    return records.selectExpr("line_id", "split", "status", *LABELLED_FIELDS)


def export_without_noise(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export both splits as CSV with headers, keeping the label and shared non-noise columns, and read them back.

    Files are written to ``<output_dir>/without_noise``, which other jobs can use as their ``data_dir``.
    """
    export_dir = f"{resolve_output_dir(spark, output_dir, 'export')}/without_noise"
    tables = {
        name: read_table(spark, data_dir, name, delivered_only=True)
        for name in ("survey_train", "survey_test")
    }
    export_columns = set.intersection(
        *(set(table.columns) for table in tables.values())
    ).difference(NOISE_COLUMNS) | {"label"}
    for name, table in tables.items():
        write_csv(
            table.select(
                [column for column in table.columns if column in export_columns]
            ),
            export_dir,
            f"{name}.csv",
        )
    return union_splits(
        *(read_table(spark, export_dir, name, delivered_only=True) for name in tables)
    )
