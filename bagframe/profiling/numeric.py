"""Distribution statistics for numeric columns, overall and by class, used as input for standard plots.

Most reports start from a frequency table. Each either computes the value counts it needs or reads them from
``counted``, a precomputed ``value_counts_by_class`` result shared across reports.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lit, when

from bagframe.domain import CAPITAL_COLUMNS, CLASSES
from bagframe.functions.classes import class_code
from bagframe.operators.columns import numeric_columns, existing_columns
from bagframe.operators.correlation import pairwise_correlations
from bagframe.operators.counts import value_counts
from bagframe.operators.ordering import report_rank
from bagframe.operators.quantiles import (
    box_statistics,
    with_cumulative_counts,
    summary_statistics,
    quantile,
)
from bagframe.sources.tables import create_local_dataframe
from bagframe.sources.workspace import checkpoint

BOX_PLOT_COLUMNS = (
    "education_num",
    "hours_per_week",
    "survey_duration_mins",
    "annual_hours_est",
    "year_of_birth",
)

WINDOW_QUANTILE = 0.99

# Number of grid points per density curve, and how far the grid extends past the min and max, in bandwidths.
CURVE_POINTS, CURVE_MARGIN = 200, 3

# Beyond this many bandwidths the Gaussian kernel underflows to 0 in double precision.
KERNEL_CUTOFF = 39


def _filter_valid_labels(persons: DataFrame) -> DataFrame:
    return persons.filter(col("label").isin(*CLASSES))


def value_counts_by_class(
    persons: DataFrame, columns: Sequence[str], counted: DataFrame | None = None
) -> DataFrame:
    """Return value counts for the columns per ``label``. Invalid labels are mapped to null."""
    if counted is not None:
        return counted.filter(col("feature").isin(list(columns)))
    labeled = persons.withColumn(
        "label", when(col("label").isin(*CLASSES), col("label"))
    )
    return value_counts(labeled, columns, by=["label"])


def frequencies(
    persons: DataFrame, columns: Sequence[str], counted: DataFrame | None = None
) -> DataFrame:
    """Return value counts for the columns across all persons."""
    if counted is None:
        return value_counts(persons, columns)
    return (
        value_counts_by_class(persons, columns, counted)
        .groupBy("feature", "value")
        .agg(F.sum("n_rows").alias("n_rows"))
    )


def summary(persons: DataFrame, counted: DataFrame | None = None) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and exact quartiles of each numeric column."""
    columns = numeric_columns(persons)
    placeholder_rows = create_local_dataframe(
        persons.sparkSession,
        [(column, None, 0) for column in columns],
        "feature string, value double, n_rows bigint",
    )
    return summary_statistics(
        frequencies(persons, columns, counted).unionByName(placeholder_rows),
        ["feature"],
    )


def capital_by_class(persons: DataFrame, counted: DataFrame | None = None) -> DataFrame:
    """Summarize the capital columns per class and overall, including the shares of zero and positive values."""
    columns = existing_columns(persons, (*CAPITAL_COLUMNS, "capital_activity_flag"))
    counts = (
        value_counts_by_class(persons, columns, counted)
        .selectExpr(
            "feature",
            "value",
            "n_rows",
            "explode(array_compact(array(label, 'all'))) as label",
        )
        .groupBy("feature", "label", "value")
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    count_aggs = [
        expr("sum(n_rows) as n_rows"),
        expr("sum(if(value = 0, n_rows, 0)) as n_zero"),
        expr("sum(if(value > 0, n_rows, 0)) as n_positive"),
    ]
    return summary_statistics(counts, ["feature", "label"], count_aggs).selectExpr(
        *("feature", "label", "n_rows", "mean", "median", "std", "max_value", "n_zero"),
        "n_zero / n_rows as zero_share",
        "n_positive / n_rows as positive_share",
    )


def boxes_by_class(persons: DataFrame, counted: DataFrame | None = None) -> DataFrame:
    """Return box plot statistics per class. Capital columns are mostly 0, so only their positive values are used."""
    counts = _filter_valid_labels(
        value_counts_by_class(
            persons,
            existing_columns(persons, (*BOX_PLOT_COLUMNS, *CAPITAL_COLUMNS)),
            counted,
        )
    )
    is_included = ~col("feature").isin(*CAPITAL_COLUMNS) | (col("value") > 0)
    return box_statistics(counts.filter(is_included), ["feature", "label"])


def correlations_with_class(persons: DataFrame) -> DataFrame:
    """Rank the numeric columns by absolute correlation with the class code."""
    pairs = [(column, "y") for column in numeric_columns(persons)]
    return (
        pairwise_correlations(persons.withColumn("y", class_code()), pairs)
        .selectExpr("feature_a as feature", "n", "r")
        .withColumn(
            "r_rank", report_rank(F.round(F.abs("r"), 9).desc_nulls_last(), "feature")
        )
    )


def correlation_matrix(persons: DataFrame) -> DataFrame:
    return pairwise_correlations(
        persons, list(product(numeric_columns(persons), repeat=2))
    )


def density_by_class(
    persons: DataFrame, column: str = "capital_gain", counted: DataFrame | None = None
) -> DataFrame:
    """Compute a Gaussian kernel density estimate per class, using Scott's rule for the bandwidth.

    Each distinct value is processed once and contributes only to the grid points within its kernel cutoff.
    """
    counts = checkpoint(
        _filter_valid_labels(value_counts_by_class(persons, [column], counted)).filter(
            "value is not null"
        )
    )
    # The means and grids have one row per class, so both are safe to broadcast.
    means = counts.groupBy("label").agg(
        expr("sum(value * n_rows) / sum(n_rows) as mean")
    )
    stddev_expr = (
        "sqrt(try_divide(sum(n_rows * pow(value - mean, 2)), sum(n_rows) - 1))"
    )
    grids = checkpoint(
        counts.join(broadcast(means), "label")
        .groupBy("label")
        .agg(
            F.sum("n_rows").alias("n"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            expr(f"{stddev_expr} * pow(sum(n_rows), -0.2D) as bandwidth"),
        )
        .filter("low < high")
        .selectExpr(
            "label",
            "n",
            "bandwidth",
            f"low - {CURVE_MARGIN} * bandwidth as start",
            f"(high - low + {2 * CURVE_MARGIN} * bandwidth) / {CURVE_POINTS - 1} as step",
        )
    )
    first_point = (
        f"int(greatest(0, floor((value - {KERNEL_CUTOFF} * bandwidth - start) / step)))"
    )
    last_point = f"int(least({CURVE_POINTS - 1}, ceil((value + {KERNEL_CUTOFF} * bandwidth - start) / step)))"
    densities = (
        counts.join(broadcast(grids), "label")
        .selectExpr("*", f"explode(sequence({first_point}, {last_point})) as point")
        .selectExpr("*", "(start + point * step - value) / bandwidth as z")
        .groupBy("label", "point")
        .agg(
            expr(
                "sum(n_rows * exp(-z * z / 2) / (n * bandwidth * sqrt(2 * pi()))) as density"
            )
        )
    )
    return (
        grids.selectExpr("*", f"explode(sequence(0, {CURVE_POINTS - 1})) as point")
        .join(densities, ["label", "point"], "left")
        .selectExpr(
            "label",
            "point",
            "start + point * step as x",
            "bandwidth",
            "if(density >= 1e-15, density, 0D) as density",
        )
    )


def capital_window(persons: DataFrame, counted: DataFrame | None = None) -> DataFrame:
    """Count the distinct (gain, loss) pairs per class, excluding outliers that would dominate a plot's scale."""
    columns = ["capital_gain", "capital_loss"]
    cumulative_counts = with_cumulative_counts(
        checkpoint(frequencies(persons, columns, counted)), ["feature"]
    )
    limits = dict(
        cumulative_counts.groupBy("feature").agg(quantile(WINDOW_QUANTILE)).collect()
    )
    gain_limit, loss_limit = (
        lit(limits.get(column)).cast("double") for column in columns
    )
    return (
        _filter_valid_labels(persons)
        .filter(
            col("capital_gain").between(0, gain_limit)
            & col("capital_loss").between(0, loss_limit)
        )
        .groupBy("label", *columns)
        .agg(count("*").alias("n_rows"))
        .withColumns({"gain_limit": gain_limit, "loss_limit": loss_limit})
    )
