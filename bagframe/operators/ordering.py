"""Scalable ranking and running totals.

A window function processes each group in a single task. To avoid that bottleneck, these operators range-partition
the rows by sort order, aggregate each partition independently, and combine only the partition subtotals.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from bagframe.settings import WINDOW_ROWS
from bagframe.sources.workspace import checkpoint

SortOrder = Sequence[Column | str]

# Frequency tables compress so well that Spark's size-based partitioning would run all their windows in one task.
ROWS_PER_WINDOW_TASK = 25_000


def with_position(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Add ``position``, the 0-based index of each row in the global sort order, using a single shuffle."""
    partitioned_df = checkpoint(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        partitioned_df.groupBy("_range").agg(F.min("_serial"), count("*")).collect()
    )
    start_positions = accumulate(
        (row_count for _, _, row_count in partition_stats), initial=0
    )
    offsets = {
        partition_id: start - min_id
        for (partition_id, min_id, _), start in zip(partition_stats, start_positions)
    }
    offsets_sql = ", ".join(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    return partitioned_df.withColumn(
        "position", expr(f"_serial + array({offsets_sql})[_range]")
    ).drop("_range", "_serial")


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add ``<col>_through`` (inclusive running total) and ``<col>_total`` (group total) for each of ``sum_cols``.

    ``order_by`` must have no ties within a group, and ``group_cols`` and ``sum_cols`` must not contain nulls.
    The input is scanned more than once, so it should be materialized.
    """
    if not group_cols or (n_rows := df.count()) > WINDOW_ROWS.get(df.sparkSession):
        return _range_partitioned_running_totals(df, group_cols, order_by, sum_cols)
    window = Window.partitionBy(*group_cols).orderBy(*order_by)
    return df.repartition(1 + n_rows // ROWS_PER_WINDOW_TASK, *group_cols).select(
        "*",
        *_sums(
            sum_cols,
            "through",
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        ),
        *_sums(
            sum_cols,
            "total",
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing),
        ),
    )


def _sums(sum_cols: Sequence[str], suffix: str, window: WindowSpec) -> list[Column]:
    return [
        F.sum(column).over(window).alias(f"{column}_{suffix}") for column in sum_cols
    ]


def _range_partitioned_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    sum_cols: Sequence[str],
) -> DataFrame:
    partitioned_df = checkpoint(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    partition_keys = [*group_cols, "_range"]
    subtotal_window = Window.partitionBy(*group_cols).orderBy("_range")
    subtotals_df = partitioned_df.groupBy(*partition_keys).agg(
        *(F.sum(column).alias(column) for column in sum_cols)
    )
    offsets_df = subtotals_df.select(
        *partition_keys,
        *_sums(
            sum_cols,
            "carried",
            subtotal_window.rowsBetween(Window.unboundedPreceding, -1),
        ),
        *_sums(
            sum_cols,
            "total",
            subtotal_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            ),
        ),
    )
    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned_df.join(offsets_df, partition_keys)
        .select("*", *_sums(sum_cols, "in_piece", running_window))
        .selectExpr(
            *df.columns,
            *(
                f"zeroifnull({column}_carried) + {column}_in_piece as {column}_through"
                for column in sum_cols
            ),
            *(f"{column}_total" for column in sum_cols),
        )
    )


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    k: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based row number in the ``rank`` column.

    Spark also applies the limit before the shuffle, so each task shuffles at most ``k`` rows per group.
    """
    ranked_df = df.withColumn(
        rank, row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    )
    return ranked_df.filter(col(rank) <= k)


def report_rank(*order_by: Column | str, within: Sequence[str] = ()) -> Column:
    """Return a 1-based row number. Use only for small reports with one row per column, model or setting."""
    return row_number().over(Window.partitionBy(*within).orderBy(*order_by))
