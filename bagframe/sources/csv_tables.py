"""Read CSV tables with a header row, matching columns by name. A malformed record fails the job."""

import threading
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    monotonically_increasing_id,
    nullif,
    raise_error,
    regexp_count,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from bagframe.sources import files
from bagframe.sources.sinks import CSV_DIALECT
from bagframe.sources.workspace import get_checkpoint_dir

# Whether quoted fields may contain line breaks (true, false or auto). Multiline files cannot be split across tasks.
LINE_BREAKS_SETTING = "spark.bagframe.csvLineBreaks"

# With a null marker that never occurs in the data, Spark reads an unquoted empty field as null and "" as empty.
UNUSED_NULL_MARKER = "\0"

_conversion_lock = threading.Lock()


def _cast_field(field: StructField) -> Column:
    if isinstance(field.dataType, StringType):
        return col(field.name)
    raw_value = nullif(col(field.name), lit(""))
    error_message = concat(
        lit(
            f"MALFORMED_RECORD: {field.name} is no {field.dataType.simpleString()} but "
        ),
        raw_value,
    )
    value = coalesce(raw_value.try_cast(field.dataType), raise_error(error_message))
    return when(raw_value.isNotNull(), value).alias(field.name)


@dataclass(frozen=True)
class CsvTable:
    header: Sequence[str]
    has_line_breaks: bool

    @classmethod
    def inspect(cls, spark: SparkSession, path: str) -> "CsvTable":
        """Read the header and detect multiline records from unbalanced quotes, unless set in the session config."""
        line_breaks_mode = spark.conf.get(LINE_BREAKS_SETTING, "auto").lower()
        unbalanced_lines = spark.read.text(path).filter(
            regexp_count("value", lit('"')) % 2 == 1
        )
        has_line_breaks = (
            not unbalanced_lines.isEmpty()
            if line_breaks_mode == "auto"
            else line_breaks_mode == "true"
        )
        return cls(spark.read.options(**CSV_DIALECT).csv(path).columns, has_line_breaks)

    def parse(
        self, reader: DataFrameReader | DataStreamReader, path: str, schema: StructType
    ) -> DataFrame:
        """Read the schema columns in the header. Streams always use multiline mode, as future files may need it."""
        multi_line = self.has_line_breaks or isinstance(reader, DataStreamReader)
        reader = reader.options(
            **CSV_DIALECT, multiLine=multi_line, nullValue=UNUSED_NULL_MARKER
        )
        string_schema = StructType(
            [StructField(name, StringType()) for name in self.header]
        )
        records = reader.csv(path, string_schema, mode="FAILFAST", enforceSchema=False)
        return records.select(
            [_cast_field(field) for field in schema if field.name in self.header]
        )


def ensure_parquet_copy(spark: SparkSession, path: str, schema: StructType) -> str:
    """Return the path of a Parquet copy of the CSV, cached per application until the source files change.

    If there is no ``row_id`` column, one is added that increases with each record's position in the file.
    """
    parquet_path = f"{get_checkpoint_dir(spark)}/bagframe/csv-{spark.sparkContext.applicationId}-{files.fingerprint(spark, path)}"
    with _conversion_lock:
        if not files.is_complete(spark, parquet_path):
            records = CsvTable.inspect(spark, path).parse(spark.read, path, schema)
            if "row_id" not in records.columns:
                records = records.withColumn("row_id", monotonically_increasing_id())
            records.write.mode("overwrite").parquet(parquet_path)
    return parquet_path
