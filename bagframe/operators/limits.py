"""Outlier clipping and median imputation, with parameters fitted on training data and applicable to any data."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    lit,
    percentile_approx,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from bagframe.concurrency import run_concurrently
from bagframe.domain import N_FOLDS
from bagframe.operators.counts import value_counts
from bagframe.operators.ordering import with_running_totals
from bagframe.operators.quantiles import with_cumulative_counts, quantile
from bagframe.sources.tables import create_local_dataframe
from bagframe.sources.workspace import checkpoint

CAP_QUANTILE = 0.995

# Approximate quantiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 5_000


@dataclass(frozen=True)
class ClipImputeParams:
    """Per-column upper bounds for clipping and medians for imputing missing values."""

    caps: Mapping[str, float | None] = field(default_factory=dict)
    medians: Mapping[str, float] = field(default_factory=dict)

    def applied(self, name: str, fill: bool = True) -> Column:
        """Cast the column to double, clip it to its cap if it has one, and impute nulls if ``fill`` is set."""
        value_sql = f"double({name})"
        if (cap := self.caps.get(name)) is not None:
            value_sql = (
                f"if({value_sql} > double('{cap!r}'), double('{cap!r}'), {value_sql})"
            )
        if fill:
            value_sql = (
                f"coalesce({value_sql}, double('{self.medians.get(name, 0.0)!r}'))"
            )
        return expr(f"{value_sql} as {name}")

    def count_capped(self) -> Column:
        """Count the values in each row that exceed their cap."""
        indicators = [
            f"if({name} > double('{cap!r}'), 1, 0)"
            for name, cap in self.caps.items()
            if cap is not None
        ]
        return expr(" + ".join(["0", *indicators]))


def _cap_and_median(capped: Collection[str], count_col: str = "n") -> Column:
    """Aggregate the cap and the post-clipping median. Clipping preserves order, so one pass finds both."""
    cap = when(
        col("feature").isin(list(capped)), quantile(CAP_QUANTILE, count=count_col)
    )
    median = zeroifnull(quantile(0.5, ceiling=cap, count=count_col))
    return struct(F.sum(count_col).alias("n"), cap.alias("cap"), median.alias("median"))


def fit_limits(
    train_df: DataFrame,
    columns: Sequence[str],
    capped: Collection[str],
    binary_cols: Sequence[str] = (),
) -> ClipImputeParams:
    """Fit exact caps and medians. An all-null column has no cap and is imputed with 0.

    ``binary_cols`` contain only 0 and 1, so their median is derived from the mean without a frequency table.
    """

    def fit_numeric() -> list[Row]:
        counts_df = value_counts(
            train_df, [name for name in columns if name not in binary_cols]
        )
        return (
            with_cumulative_counts(checkpoint(counts_df), ["feature"])
            .groupBy("feature")
            .agg(_cap_and_median(capped))
            .collect()
        )

    def fit_binary() -> dict[str, float]:
        median_exprs = [
            f"zeroifnull((signum(avg({name}) - 0.5D) + 1) / 2) as {name}"
            for name in binary_cols
        ]
        return (
            train_df.selectExpr(*median_exprs).first().asDict() if binary_cols else {}
        )

    numeric_stats, medians = run_concurrently(
        train_df.sparkSession, [fit_numeric, fit_binary]
    )
    caps = {feature: stats.cap for feature, stats in numeric_stats}
    medians |= {feature: stats.median for feature, stats in numeric_stats}
    return ClipImputeParams(
        {name: caps.get(name) for name in capped},
        {name: medians.get(name, 0.0) for name in columns},
    )


def fit_out_of_fold_limits(
    df: DataFrame, columns: Sequence[str], capped: Collection[str]
) -> DataFrame:
    """Fit out-of-fold ``n``, ``cap`` and ``median`` for every fold and column, using one scan and one sort."""
    count_cols = [f"n_outside_{fold}" for fold in range(N_FOLDS)]
    count_aggs = [
        expr(f"count_if(fold != {fold} and value is not null) as {name}")
        for fold, name in enumerate(count_cols)
    ]
    features_df = create_local_dataframe(
        df.sparkSession, zip(columns), "feature string"
    )
    counts_df = value_counts(df, columns, also=count_aggs).unionByName(
        features_df, allowMissingColumns=True
    )
    return (
        with_running_totals(
            checkpoint(counts_df.fillna(0, count_cols)),
            ["feature"],
            ["value"],
            count_cols,
        )
        .groupBy("feature")
        .agg(
            array(
                *(_cap_and_median(capped, count_col) for count_col in count_cols)
            ).alias("by_fold")
        )
        .selectExpr("feature", "posexplode(by_fold) as (fold, limits)")
        .select("fold", "feature", "limits.*")
    )


def approximate_quantiles(
    df: DataFrame, columns: Sequence[str], per_milles: Sequence[int]
) -> DataFrame:
    """Estimate quantiles with one mergeable sketch per column, in a single scan that shuffles no raw values."""
    fractions = [per_mille / 1000 for per_mille in per_milles]
    sketches = [
        struct(
            lit(name).alias("feature"),
            count(name).alias("n"),
            percentile_approx(
                col(name).cast("double"), fractions, SKETCH_ACCURACY
            ).alias("estimates"),
        )
        for name in columns
    ]
    return (
        df.agg(array(*sketches).alias("sketches"))
        .select(inline("sketches"))
        .select("*", posexplode(lit(list(per_milles))).alias("place", "per_mille"))
        .selectExpr("feature", "per_mille", "n", "estimates[place] as estimate")
    )
