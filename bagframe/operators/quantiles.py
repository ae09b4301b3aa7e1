"""Exact quantiles and the statistics derived from them.

Spark's built-in exact percentile collects all distinct values of a group in one task. These operators take a
frequency table (``value``, ``n_rows``) and locate the target ranks using distributed running totals.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, try_divide, when

from bagframe.operators.joins import join_lookup
from bagframe.operators.ordering import with_running_totals
from bagframe.sources.workspace import checkpoint

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Values more than this many interquartile ranges below Q1 or above Q3 are outliers.
WHISKER_IQR_MULTIPLIER = 1.5


def with_cumulative_counts(
    counts_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add the running totals ``quantile`` needs to a materialized frequency table. Null values are kept with ``n`` = 0."""
    weighted_df = counts_df.selectExpr(
        "*", "if(value is null, 0, n_rows) as n", "value * n_rows as mass"
    )
    return with_running_totals(weighted_df, group_cols, ["value"], ["n", "mass"])


def quantile(q: float, ceiling: Column | None = None, count: str = "n") -> Column:
    """Aggregate the running totals of ``count`` to the value at position ``q * (n - 1)``, linearly interpolated.

    If ``ceiling`` is given, compute the quantile as if the values were first capped at it.
    """
    position = f"{q!r}D * ({count}_total - 1)"
    lower, upper = (
        expr(f"min(if({count}_through > {round_fn}({position}), value, null))")
        for round_fn in ("floor", "ceil")
    )
    if ceiling is not None:
        lower = least(lower, ceiling)
        upper = least(upper, ceiling)
    return lower + (upper - lower) * expr(f"max({position} - floor({position}))")


def _quartiles() -> list[Column]:
    return [quantile(q).alias(name) for name, q in QUARTILES.items()]


def summary_statistics(
    counts_df: DataFrame, group_cols: Sequence[str], extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, quartiles, max and any ``extra_aggs`` per group."""
    sum_of_squares = "if(min(value) < max(value), sum(n * pow(value - try_divide(mass_total, n_total), 2)), 0D)"
    return (
        with_cumulative_counts(checkpoint(counts_df), group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum("n").alias("n"),
            try_divide(F.sum("mass"), F.sum("n")).alias("mean"),
            expr(f"if(sum(n) > 1, sqrt({sum_of_squares} / (sum(n) - 1)), null)").alias(
                "std"
            ),
            F.min("value").alias("min_value"),
            *_quartiles(),
            F.max("value").alias("max_value"),
            *extra_aggs,
        )
    )


def box_statistics(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute box plot quartiles, whiskers and outlier counts for each group with a non-null value."""
    counts_df = checkpoint(counts_df.filter("value is not null"))
    quartiles_df = (
        with_cumulative_counts(counts_df, group_cols)
        .groupBy(*group_cols)
        .agg(*_quartiles())
    )
    max_whisker_length = WHISKER_IQR_MULTIPLIER * (col("q3") - col("q1"))
    is_inlier = col("value").between(
        col("q1") - max_whisker_length, col("q3") + max_whisker_length
    )
    return (
        join_lookup(counts_df, quartiles_df, group_cols, row_key="value")
        .groupBy(*group_cols)
        .agg(
            F.sum("n_rows").alias("n"),
            *(F.max(name).alias(name) for name in QUARTILES),
            F.min(when(is_inlier, col("value"))).alias("whisker_low"),
            F.max(when(is_inlier, col("value"))).alias("whisker_high"),
            F.sum(when(is_inlier, 0).otherwise(col("n_rows"))).alias("n_outliers"),
        )
    )
