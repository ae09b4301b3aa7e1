"""Column selection by role or type, and inline row validation before writes."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import assert_true, isnull
from pyspark.sql.types import NumericType, StringType

from bagframe.domain import PERSON_KEY

ID_COLUMNS = ("row_id", *PERSON_KEY)


def existing_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the given columns that exist in the DataFrame."""
    return [column for column in columns if column in df.columns]


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the numeric columns, excluding identifiers."""
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    return [name for name in numeric_cols if name not in ID_COLUMNS]


def text_columns(df: DataFrame) -> list[str]:
    """Return the string columns, excluding the label."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, StringType) and field.name != "label"
    ]


def assert_rows(df: DataFrame, condition: Column, message: str) -> DataFrame:
    """Add a lazy assertion that fails the job if a row violates the condition. It needs no extra scan."""
    return df.filter(isnull(assert_true(condition, message)))
