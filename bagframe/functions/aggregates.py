"""Deterministic aggregates that do not depend on row order or partitioning."""

from pyspark.sql import Column
from pyspark.sql.functions import col, min_by, when

from bagframe.functions.classes import class_code


def first_non_null(value: Column) -> Column:
    """Return the non-null value with the lowest ``row_id``."""
    return min_by(value, when(value.isNotNull(), col("row_id")))


def household_class() -> Column:
    """Return the class code of the household's first valid label, as ``y``."""
    return first_non_null(class_code()).alias("y")
