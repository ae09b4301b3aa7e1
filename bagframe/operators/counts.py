"""Frequency tables, the pre-aggregation behind most statistics in this package."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, struct

from bagframe.domain import CLASS_CODES
from bagframe.sources.workspace import checkpoint


def value_counts(
    df: DataFrame,
    columns: Sequence[str],
    value_type: str = "double",
    *,
    by: Sequence[str] = (),
    also: Sequence[Column] = (),
) -> DataFrame:
    """Count the values of many columns in one scan and one shuffle.

    The result has the ``by`` columns, ``feature`` (the column name), ``value`` (including null), ``n_rows``
    and any extra aggregates in ``also``. Partial aggregation reduces a skewed value to one row per task.
    """
    values_sql = ", ".join(f"cast(`{column}` as {value_type})" for column in columns)
    names_sql = ", ".join(f"'{column}'" for column in columns)
    return (
        df.selectExpr(
            "*",
            f"posexplode(cast(array({values_sql}) as array<{value_type}>)) as (feature, value)",
        )
        .groupBy(*by, "feature", "value")
        .agg(count("*").alias("n_rows"), *also)
        .withColumn(
            "feature", expr(f"cast(array({names_sql}) as array<string>)[feature]")
        )
    )


def class_sizes(df: DataFrame) -> list[int]:
    """Return the row count for each class code in ``y``."""
    return list(
        df.selectExpr(*(f"count_if(y = {code})" for code in CLASS_CODES)).first()
    )


def with_global_aggregates(df: DataFrame, **aggregates: Column) -> DataFrame:
    """Checkpoint the DataFrame and add global aggregates to every row using a scalar subquery."""
    df = checkpoint(df)
    totals_df = df.agg(
        struct(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
    )
    return df.withColumn("_totals", totals_df.scalar()).select(*df.columns, "_totals.*")


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition an input with few partitions so expensive per-row work uses all cores. Larger inputs are unchanged.

    Rows are hash-partitioned by the first column, which is the id in every input table.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores, df.columns[0])
        if 2 * df.rdd.getNumPartitions() <= n_cores
        else df
    )
