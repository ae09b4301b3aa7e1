"""Profile survey metadata columns and check them for target leakage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    desc,
    expr,
    when,
)

from bagframe.domain import CLASSES
from bagframe.functions.aggregates import household_class
from bagframe.functions.classes import by_class, class_code, class_counts, argmax_class
from bagframe.operators.columns import existing_columns
from bagframe.operators.folds import household_sizes
from bagframe.operators.ordering import top_k_per_group, with_running_totals
from bagframe.profiling.columns import (
    NEAR_CONSTANT_SHARE,
    cardinality_stats,
    mixed_value_counts,
)
from bagframe.profiling.numeric import frequencies
from bagframe.sources.workspace import checkpoint

# Candidate noise or leakage columns, and the subset that contains information from outside the interview.
LEAKAGE_CANDIDATE_COLUMNS = (
    "interviewer_id",
    "processing_flag",
    "survey_year",
    "currency_code",
    "poverty_line_usd",
    "is_adult_flag",
    "person_idx",
    "bag_id",
    "bag_size",
)
EXTERNAL_COLUMNS = ("poverty_line_usd", "is_adult_flag", "survey_year", "currency_code")

# Candidate columns whose full distribution is reported.
HISTOGRAM_COLUMNS = (
    "survey_year",
    "processing_flag",
    "is_adult_flag",
    "interviewer_id",
    "poverty_line_usd",
)
VALUE_COUNT_COLUMNS = (*EXTERNAL_COLUMNS, "processing_flag")

TOP_N_VALUES = 3
MAX_DISCRETE_BINS, EQUAL_BINS = 20, 50

_VALUE_AS_TEXT = (
    "coalesce(text, string(whole), format_string('%.1f', fraction)) as value"
)


def suspected_columns(persons: DataFrame) -> DataFrame:
    """Return the most frequent values of each leakage candidate column, with a per-column verdict."""
    counts = checkpoint(
        mixed_value_counts(
            persons, existing_columns(persons, LEAKAGE_CANDIDATE_COLUMNS)
        )
    )
    frequency_order = [desc("n_rows"), "whole", "fraction", "text"]
    verdict = (
        when(col("n_distinct") == 1, "constant")
        .when(col("top_share") > NEAR_CONSTANT_SHARE, "near_constant")
        .when(col("column_name").isin(*EXTERNAL_COLUMNS), "potential_leakage")
        .otherwise("ok")
    )
    return (
        top_k_per_group(
            counts, ["column_name"], frequency_order, TOP_N_VALUES, rank="value_rank"
        )
        .join(cardinality_stats(counts).withColumn("verdict", verdict), "column_name")
        .selectExpr(
            "column_name",
            "value_rank",
            _VALUE_AS_TEXT,
            "n_rows",
            "n_rows / n_values as share",
            "n_distinct",
            "verdict",
        )
    )


def fieldwork_value_counts(persons: DataFrame) -> DataFrame:
    """Return value counts for the columns expected to be constant, so unexpected values can be traced."""
    counts = mixed_value_counts(persons, existing_columns(persons, VALUE_COUNT_COLUMNS))
    return counts.selectExpr(
        "column_name",
        "coalesce(text, string(whole), string(fraction)) as value",
        "n_rows",
    )


def histograms(
    persons: DataFrame,
    columns: tuple[str, ...] = HISTOGRAM_COLUMNS,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Build histograms: one bin per value for low-cardinality columns, else equal-width bins, including empty ones."""
    counts = checkpoint(
        frequencies(persons, existing_columns(persons, columns), counted).filter(
            "value is not null"
        )
    )
    ranges = counts.groupBy("feature").agg(
        expr(f"count(*) <= {MAX_DISCRETE_BINS} as is_discrete"),
        F.min("value").alias("low"),
        expr("max(value) - min(value) as width"),
    )
    # Safe to broadcast: one row per profiled column.
    counts_with_range = counts.join(broadcast(ranges), "feature")

    discrete = top_k_per_group(
        counts_with_range.filter("is_discrete"),
        ["feature"],
        ["value"],
        MAX_DISCRETE_BINS,
    ).selectExpr(
        "feature as column_name",
        "rank - 1 as bin",
        "value as bin_low",
        "value as bin_high",
        "n_rows",
    )
    bin_expr = (
        f"int(least({EQUAL_BINS - 1}, {EQUAL_BINS} * (value - low) / width)) as bin"
    )
    non_empty_bins = counts_with_range.filter("not is_discrete").selectExpr(
        "feature", "low", "width", bin_expr, "n_rows"
    )
    all_bins = ranges.filter("not is_discrete").selectExpr(
        "feature",
        "low",
        "width",
        f"explode(sequence(0, {EQUAL_BINS - 1})) as bin",
        "0L as n_rows",
    )
    binned = (
        non_empty_bins.unionByName(all_bins)
        .groupBy("feature", "low", "width", "bin")
        .agg(F.sum("n_rows").alias("n_rows"))
        .selectExpr(
            "feature as column_name",
            "bin",
            f"low + width * bin / {EQUAL_BINS} as bin_low",
            f"low + width * (bin + 1) / {EQUAL_BINS} as bin_high",
            "n_rows",
        )
    )
    return discrete.unionByName(binned)


def interviewer_purity(persons: DataFrame) -> DataFrame:
    """Return the row count, household count and class purity (modal class share) for each interviewer."""
    count_columns = [f"n_{name}" for name in CLASSES]
    return (
        persons.filter("interviewer_id is not null")
        .withColumn("y", class_code())
        .groupBy("interviewer_id")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("bag_id").alias("n_bags"),
            *class_counts(),
        )
        .withColumn(
            "n_classes",
            expr(" + ".join(f"int({column} > 0)" for column in count_columns)),
        )
        .select(
            "interviewer_id",
            "n_rows",
            "n_bags",
            "n_classes",
            when(
                col("n_classes") > 0, by_class(CLASSES, argmax_class(count_columns))
            ).alias("modal_class"),
            expr(
                f"try_divide(greatest({', '.join(count_columns)}), {' + '.join(count_columns)}) as modal_share"
            ),
            expr("n_classes = 1 as single_class"),
        )
    )


def id_order_runs_test(persons: DataFrame) -> DataFrame:
    """Compare each class's number of runs in household ID order with the number expected under random order.

    Two households of a class are in the same run if and only if the same number of other-class households
    precedes them.
    """
    other_class_flags = [f"not_{name}" for name in CLASSES]
    households = checkpoint(
        household_sizes(persons, household_class())
        .filter("y is not null")
        .selectExpr(
            "bag_id",
            "y",
            *(
                f"int(y != {code}) as {flag}"
                for code, flag in enumerate(other_class_flags)
            ),
        )
    )
    runs = (
        with_running_totals(households, [], ["bag_id"], other_class_flags)
        .selectExpr(
            "bag_id",
            "y",
            f"array({', '.join(f'{flag}_through' for flag in other_class_flags)})[y] as others_before",
            f"array({', '.join(f'{flag}_total' for flag in other_class_flags)})[y] as n_others",
        )
        .groupBy("y", "n_others", "others_before")
        .agg(
            count("*").alias("length"),
            F.min("bag_id").alias("first_id"),
            F.max("bag_id").alias("last_id"),
        )
    )
    return (
        runs.groupBy(by_class(CLASSES).alias("label"), "n_others")
        .agg(
            F.sum("length").alias("n_bags"),
            F.min("first_id").alias("min_bag_id"),
            F.max("last_id").alias("max_bag_id"),
            count("*").alias("n_runs"),
            F.max("length").alias("longest_run"),
        )
        .withColumn(
            "expected_runs",
            expr("double(n_bags) * (n_others + 1) / (n_bags + n_others)"),
        )
        .withColumn("run_ratio", expr("n_runs / expected_runs"))
        .drop("n_others")
    )
