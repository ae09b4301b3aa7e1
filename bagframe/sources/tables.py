"""Read input tables from ``<folder>/<table>.parquet`` or ``<folder>/<table>.csv`` (with header), file or folder."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from bagframe.domain import NOISE_COLUMNS
from bagframe.settings import FILES_PER_BATCH
from bagframe.sources import files
from bagframe.sources.csv_tables import CsvTable, ensure_parquet_copy
from bagframe.sources.schemas import TABLES


def resolve_table_path(spark: SparkSession, folder: str, table: str) -> str:
    """Return the path of the table, preferring Parquet over CSV if both exist."""
    for extension in ("parquet", "csv"):
        if files.exists(spark, path := f"{folder}/{table}.{extension}"):
            return path
    raise FileNotFoundError(f"{folder} holds neither {table}.parquet nor {table}.csv")


def _build_read_schema(
    table: str,
    source_columns: Sequence[str],
    optional_columns: Sequence[str] = NOISE_COLUMNS,
) -> StructType:
    return StructType(
        [
            field
            for field in TABLES[table]
            if field.name in (*source_columns, *optional_columns)
        ]
    )


def read_table(
    spark: SparkSession, folder: str, table: str, *, delivered_only: bool = False
) -> DataFrame:
    """Read a table using its declared schema.

    Columns missing from the files are omitted, so a job that needs one fails with an error naming it. Only the
    noise columns are optional: if missing, they are filled with nulls unless ``delivered_only`` is set.
    """
    path = resolve_table_path(spark, folder, table)
    if path.endswith(".csv"):
        path = ensure_parquet_copy(spark, path, TABLES[table])
    schema = _build_read_schema(
        table, spark.read.parquet(path).columns, () if delivered_only else NOISE_COLUMNS
    )
    return spark.read.schema(schema).parquet(path)


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that accepts files of any age. By default Spark skips those a week behind the newest."""
    return spark.readStream.options(
        maxFilesPerTrigger=FILES_PER_BATCH.get(spark), maxFileAge="36500d"
    )


def stream_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a table as a file stream using its declared schema. All CSV files must have the same header."""
    path = resolve_table_path(spark, folder, table)
    schema = TABLES[table]
    # File streams require a folder or a glob, so a single file is passed as a glob that matches only that file.
    source_path = (
        path
        if files.is_folder(spark, path)
        else f"{folder}/{{{path.removeprefix(f'{folder}/')}}}"
    )
    if not path.endswith(".csv"):
        return file_stream_reader(spark).schema(schema).parquet(source_path)
    csv_table = CsvTable.inspect(spark, path)
    return csv_table.parse(file_stream_reader(spark), source_path, schema).to(
        _build_read_schema(table, csv_table.header)
    )


def read_train(spark: SparkSession, folder: str) -> DataFrame:
    """Read the training set of labelled person records."""
    return read_table(spark, folder, "survey_train")


def read_test(spark: SparkSession, folder: str) -> DataFrame:
    """Read the test set of person records whose households are to be classified."""
    return read_table(spark, folder, "survey_test")


def union_splits(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union the train and test sets with a ``split`` column, filling missing columns with nulls."""
    return train.select(lit("train").alias("split"), "*").unionByName(
        test.select(lit("test").alias("split"), "*"), allowMissingColumns=True
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows as a local relation, which can be read without a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
