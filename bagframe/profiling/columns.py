"""Column profiling: null counts, cardinality, most frequent values and drop suggestions."""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, inline, when
from pyspark.sql.types import DataType, FractionalType, IntegralType, StructField

from bagframe.domain import PERSON_KEY
from bagframe.operators.columns import numeric_columns
from bagframe.operators.correlation import pairwise_correlations
from bagframe.operators.counts import repartition_small_input, value_counts
from bagframe.operators.ordering import report_rank
from bagframe.sources.tables import create_local_dataframe
from bagframe.sources.workspace import checkpoint

# A column is near-constant if a single value accounts for more than this share of its non-null values.
NEAR_CONSTANT_SHARE = 0.95

# Two columns are treated as duplicates if their absolute correlation exceeds this threshold.
DUPLICATE_CORRELATION_THRESHOLD = 0.999999999

# Sketch sizes: distinct counts have a standard error of 0.8%, and the top value's share has an error below 0.002.
HLL_PRECISION_BITS = 14
MAX_TRACKED_VALUES = 1_500


def _null_counts(df: DataFrame, prefix: str) -> DataFrame:
    non_null_counts_sql = ", ".join(
        f"'{column}', count(`{column}`)" for column in df.columns
    )
    return (
        df.selectExpr("count(*) as n_rows", f"map({non_null_counts_sql}) as filled")
        .selectExpr("n_rows", "explode(filled) as (column_name, n_values)")
        .selectExpr(
            "column_name",
            f"n_rows - n_values as {prefix}_nulls",
            f"try_divide(100 * (n_rows - n_values), n_rows) as {prefix}_pct",
        )
    )


def missing_values(train: DataFrame, test: DataFrame) -> DataFrame:
    """Return train and test null counts for columns with nulls in train, ranked by descending train null count."""
    return (
        _null_counts(train, "train")
        .filter("train_nulls > 0")
        .join(_null_counts(test, "test"), "column_name", "left")
        .withColumn("null_rank", report_rank(desc("train_nulls"), "column_name"))
    )


def _value_column_and_type(data_type: DataType) -> tuple[str, str]:
    if isinstance(data_type, IntegralType):
        return "whole", "bigint"
    return (
        ("fraction", "double")
        if isinstance(data_type, FractionalType)
        else ("text", "string")
    )


def mixed_value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows (``n_rows``) per ``column_name`` and non-null value, for columns of any type.

    Each value is stored in ``whole``, ``fraction`` or ``text`` according to its type, to preserve precision and
    sort order.
    """
    columns_by_type = {
        ("whole", "bigint"): [],
        ("fraction", "double"): [],
        ("text", "string"): [],
    }
    for column in columns:
        columns_by_type[_value_column_and_type(df.schema[column].dataType)].append(
            column
        )
    counts_by_type = [
        value_counts(df, column_names, value_type)
        .filter("value is not null")
        .withColumnsRenamed({"feature": "column_name", "value": value_column})
        for (value_column, value_type), column_names in columns_by_type.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        counts_by_type,
    )


def cardinality_stats(counts: DataFrame) -> DataFrame:
    """Aggregate ``mixed_value_counts`` output into each column's non-null count, distinct count and top value share."""
    return counts.groupBy("column_name").agg(
        F.sum("n_rows").alias("n_values"),
        count("*").alias("n_distinct"),
        expr("max(n_rows) / sum(n_rows) as top_share"),
    )


def drop_suggestions(persons: DataFrame) -> DataFrame:
    """Classify each input column as identifier, constant, near-constant, redundant or keep.

    When two columns are perfectly correlated, the one that sorts first alphabetically is marked redundant.
    """
    columns = [
        column for column in persons.columns if column not in ("row_id", "label")
    ]
    columns_df = create_local_dataframe(
        persons.sparkSession, [(column,) for column in columns], "column_name string"
    )
    drop_reason = (
        when(col("column_name").isin(*PERSON_KEY), "identifier")
        .when(col("n_distinct") <= 1, "constant")
        .when(col("top_share") > NEAR_CONSTANT_SHARE, "near_constant")
    )
    column_stats = checkpoint(
        columns_df.join(
            cardinality_stats(mixed_value_counts(persons, columns)),
            "column_name",
            "left",
        )
        .fillna(0, ["n_distinct"])
        .withColumn("verdict", drop_reason)
    )
    informative_columns = {
        row.column_name for row in column_stats.filter("verdict is null").collect()
    }
    candidates = sorted(informative_columns.intersection(numeric_columns(persons)))
    redundant_df = (
        pairwise_correlations(persons, list(combinations(candidates, 2)))
        .filter(F.abs("r") > DUPLICATE_CORRELATION_THRESHOLD)
        .groupBy(col("feature_a").alias("column_name"))
        .agg(F.min("feature_b").alias("twin"))
    )
    return column_stats.join(redundant_df, "column_name", "left").selectExpr(
        "column_name",
        "n_distinct",
        "top_share",
        "coalesce(verdict, if(twin is null, 'keep', 'redundant')) as verdict",
        "twin",
    )


def _sketch_aggregates_sql(field: StructField) -> str:
    # Adding 0 normalises -0.0 to 0.0.
    value_sql = (
        f"`{field.name}` + 0"
        if isinstance(field.dataType, FractionalType)
        else f"`{field.name}`"
    )
    hash_sql = f"if({value_sql} is null, null, xxhash64({value_sql}))"
    return f"""named_struct(
        'column_name', '{field.name}',
        'n_values', count({value_sql}),
        'n_nulls', count(*) - count({value_sql}),
        'approx_distinct', hll_sketch_estimate(hll_sketch_agg({hash_sql}, {HLL_PRECISION_BITS})),
        'top_rows', get(filter(approx_top_k({value_sql}, 2, {MAX_TRACKED_VALUES}), top -> top.item is not null), 0).count)"""


def approximate_profile(df: DataFrame) -> DataFrame:
    """Profile each column's nulls, cardinality and top value share using fixed-size sketches.

    The sketches avoid shuffling by value. If no frequent value is found, the top share assumes a uniform
    distribution. ``is_constant`` is exact, because the sketch overcounts a value by less than the count of all
    other values.
    """
    sketches_sql = ", ".join(
        _sketch_aggregates_sql(field) for field in df.schema if field.name != "row_id"
    )
    return (
        repartition_small_input(df)
        .selectExpr(f"array({sketches_sql}) as sketches")
        .select(inline("sketches"))
        .selectExpr(
            "column_name",
            "n_values",
            "n_nulls",
            "approx_distinct",
            "coalesce(top_rows / n_values, try_divide(1, approx_distinct)) as approx_top_share",
            "top_rows <=> n_values as is_constant",
            f"not is_constant and zeroifnull(approx_top_share) > {NEAR_CONSTANT_SHARE}D as is_near_constant",
        )
    )
