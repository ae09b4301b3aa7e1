"""Ingest raw CSV deliveries: parse and validate each line, write valid records and quarantine invalid ones."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    zeroifnull,
)
from pyspark.sql.types import StringType

from bagframe.concurrency import run_concurrently
from bagframe.functions.csv_fields import split_fields, cast_field
from bagframe.operators.joins import join_lookup
from bagframe.sources import files
from bagframe.sources.schemas import LABELLED_FIELDS, PERSON_FIELDS
from bagframe.sources.sinks import write_table
from bagframe.sources.workspace import checkpoint

HEADER_PREFIX = "bag_id,"

SKIPPED, BAD_FIELD_COUNT, BAD_NUMBER, OK = STATUSES = (
    "skipped",
    "bad_field_count",
    "bad_number",
    "ok",
)


def find_raw_files_folder(spark: SparkSession, data_dir: str) -> str | None:
    """Return ``<data_dir>/deliveries`` if the input is raw CSV files rather than a table of lines, else None."""
    folder = f"{data_dir}/deliveries"
    return folder if files.exists(spark, folder) else None


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Return each line of a text source with its file name and block offset."""
    return text_df.selectExpr(
        "_metadata.file_name", "_metadata.file_block_start as block", "value as line"
    )


def with_line_numbers(lines_with_metadata: DataFrame) -> DataFrame:
    """Add per-file line numbers. Lines are counted per block, so a large file stays distributed across tasks."""
    lines = checkpoint(
        lines_with_metadata.withColumn("line_id", monotonically_increasing_id())
    )
    preceding_window = (
        Window.partitionBy("file_name")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = (
        lines.groupBy("file_name", "block")
        .agg(count("*").alias("n_lines"), F.min("line_id").alias("first_id"))
        .withColumn("lines_before", zeroifnull(F.sum("n_lines").over(preceding_window)))
    )
    return join_lookup(
        lines, block_offsets, ["file_name", "block"], row_key="line_id"
    ).selectExpr(
        "line_id",
        "file_name",
        "int(lines_before + line_id - first_id + 1) as line_no",
        "line",
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add each line's ``split`` and validation ``status``, plus its typed fields when the status is ``ok``."""
    field_exprs = {
        name: f"get(fields, {index})" for index, name in enumerate(LABELLED_FIELDS)
    }
    numeric_fields = [
        name
        for name, data_type in LABELLED_FIELDS.items()
        if not isinstance(data_type, StringType)
    ]
    status_expr = f"""case
        when line is null or line = '' or startswith(line, '{HEADER_PREFIX}') then '{SKIPPED}'
        when size(fields) != if(split = 'train', {len(LABELLED_FIELDS)}, {len(PERSON_FIELDS)}) then '{BAD_FIELD_COUNT}'
        when {" or ".join(f"{name} is null and length({field_exprs[name]}) > 0" for name in numeric_fields)} then '{BAD_NUMBER}'
        else '{OK}' end"""
    return (
        lines.selectExpr(
            "*", "if(startswith(file_name, 'train'), 'train', 'test') as split"
        )
        .withColumn("fields", split_fields(col("line")))
        .withColumns(
            {
                name: cast_field(field_exprs[name], data_type)
                for name, data_type in LABELLED_FIELDS.items()
            }
        )
        .withColumn("status", expr(status_expr))
        .selectExpr(
            *("line_id", "file_name", "line_no", "split", "status"),
            f"if(status = '{OK}', null, line) as line",
            *(
                f"if(status = '{OK}', {name}, null) as {name}"
                for name in LABELLED_FIELDS
            ),
        )
    )


def parse_and_write_records(
    lines: DataFrame, output_dir: str, part: str = ""
) -> DataFrame:
    """Parse the lines once, write the ``train``, ``test`` and ``quarantine`` tables, and return all parsed lines.

    If ``part`` is given, only that subfolder of each table is written or overwritten.
    """
    parsed = checkpoint(parse_lines(lines))
    lineage_columns = ("line_id", "file_name", "line_no")
    valid_df = parsed.filter(col("status") == OK)
    invalid_df = parsed.filter(col("status").isin(BAD_FIELD_COUNT, BAD_NUMBER))
    tables = {
        "train": valid_df.filter("split = 'train'").selectExpr(
            *lineage_columns, *LABELLED_FIELDS
        ),
        "test": valid_df.filter("split = 'test'").selectExpr(
            *lineage_columns, *PERSON_FIELDS
        ),
        "quarantine": invalid_df.selectExpr(
            *lineage_columns, "status as reason", "line"
        ),
    }
    write_tasks = [
        partial(write_table, df, output_dir, f"{name}/{part}")
        for name, df in tables.items()
    ]
    run_concurrently(lines.sparkSession, write_tasks)
    return parsed
