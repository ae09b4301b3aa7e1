"""Exploratory profiling of the training data: individual reports and a job that writes them together."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from bagframe.concurrency import run_concurrently
from bagframe.domain import CLASSES
from bagframe.operators.columns import numeric_columns
from bagframe.operators.counts import repartition_small_input
from bagframe.profiling import classes, columns, households, leakage, numeric
from bagframe.sources.sinks import write_table
from bagframe.sources.tables import (
    read_table,
    read_test,
    read_train,
    create_local_dataframe,
    union_splits,
)
from bagframe.sources.workspace import checkpoint, resolve_output_dir


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and households per label, and report the minority class, majority class and imbalance ratio."""
    return classes.balance(read_train(spark, data_dir))


def category_class_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution for each value of each categorical column."""
    return classes.shares_by_category(read_train(spark, data_dir))


def education_tier_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate education tier and class, as counts and shares."""
    return classes.shares_by_education_tier(read_train(spark, data_dir))


def bag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each household for a mismatch between declared and actual size, and for conflicting labels."""
    return households.audit_households(read_train(spark, data_dir))


def bag_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count households by declared size and by actual size."""
    return households.size_distribution(bag_audit(spark, data_dir))


def bag_size_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of household size per class."""
    return households.size_by_class(bag_audit(spark, data_dir))


def mixed_label_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent label combinations in households with conflicting labels."""
    return households.mixed_label_combinations(bag_audit(spark, data_dir))


def train_test_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare household composition in train and test, which the household features assume is similar."""
    return households.compare_composition(
        union_splits(read_train(spark, data_dir), read_test(spark, data_dir))
    )


def null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column in train and test."""
    return columns.missing_values(
        read_train(spark, data_dir), read_test(spark, data_dir)
    )


def suggest_drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest columns to drop before training: identifiers, constants, near-constants and duplicates."""
    return columns.drop_suggestions(read_train(spark, data_dir))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column cheaply: nulls, approximate cardinality and approximate top-value share."""
    return columns.approximate_profile(read_train(spark, data_dir))


def leakage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top values of each fieldwork column, flagging constant columns and possible target leakage."""
    return leakage.suspected_columns(read_train(spark, data_dir))


def noise_column_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for the columns expected to be constant."""
    return leakage.fieldwork_value_counts(read_train(spark, data_dir))


def noise_column_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of the numeric fieldwork columns."""
    return leakage.histograms(read_train(spark, data_dir))


def interviewer_purity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report workload and class distribution per interviewer; a single-class interviewer would leak the label."""
    return leakage.interviewer_purity(read_train(spark, data_dir))


def id_order_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether adjacent household IDs share a class more often than expected by chance (runs test)."""
    return leakage.id_order_runs_test(read_train(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for every numeric column, with exact quartiles."""
    return numeric.summary(read_train(spark, data_dir))


def capital_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the zero-inflated capital columns across classes."""
    return numeric.capital_by_class(read_train(spark, data_dir))


def box_stats_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class box plot statistics for education, hours, age, interview duration and positive capital."""
    return numeric.boxes_by_class(read_train(spark, data_dir))


def label_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the numeric columns by their correlation with the class."""
    return numeric.correlations_with_class(read_train(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between numeric columns, using rows where both are non-null."""
    return numeric.correlation_matrix(read_train(spark, data_dir))


def capital_gain_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a smoothed density of capital gain per class."""
    return numeric.density_by_class(read_train(spark, data_dir))


def capital_scatter_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare capital gain and loss per class, up to the 99th percentile of each."""
    return numeric.capital_window(read_train(spark, data_dir))


@dataclass(frozen=True)
class Report:
    """A person-level report definition. The report is skipped if any column in ``needs`` is missing."""

    build: Callable[..., DataFrame]
    needs: tuple[str, ...] = ()
    shares_counts: bool = False


PERSON_REPORTS = {
    "correlation_matrix": Report(numeric.correlation_matrix),
    "label_correlations": Report(numeric.correlations_with_class),
    "describe_numeric": Report(numeric.summary, shares_counts=True),
    "box_stats_by_class": Report(numeric.boxes_by_class, shares_counts=True),
    "capital_by_class": Report(numeric.capital_by_class, shares_counts=True),
    "capital_gain_density": Report(
        numeric.density_by_class, ("capital_gain",), shares_counts=True
    ),
    "capital_scatter_window": Report(
        numeric.capital_window, ("capital_gain", "capital_loss"), shares_counts=True
    ),
    "class_balance": Report(classes.balance),
    "category_class_shares": Report(classes.shares_by_category),
    "education_tier_by_class": Report(
        classes.shares_by_education_tier, needs=("education_tier",)
    ),
    "leakage_report": Report(leakage.suspected_columns),
    "noise_column_value_counts": Report(leakage.fieldwork_value_counts),
    "noise_column_histograms": Report(leakage.histograms, shares_counts=True),
    "interviewer_purity": Report(leakage.interviewer_purity, needs=("interviewer_id",)),
}

HOUSEHOLD_REPORTS = {
    "bag_size_distribution": households.size_distribution,
    "bag_size_by_class": households.size_by_class,
    "mixed_label_combinations": households.mixed_label_combinations,
}

# Metric name -> (data type, source table, aggregate expression).
SUMMARY_METRICS = {
    "train_rows": ("bigint", "train", "count(*)"),
    "test_rows": ("bigint", "test", "count(*)"),
    **{
        f"{name}_pct": ("double", "class_balance", f"sum(if(label = '{name}', pct, 0))")
        for name in CLASSES
    },
    "minority_class": ("string", "class_balance", "max(if(is_minority, label, null))"),
    "majority_class": ("string", "class_balance", "max(if(is_majority, label, null))"),
    "imbalance_ratio": ("double", "class_balance", "max(imbalance_ratio)"),
    "total_bags": ("bigint", "bag_audit", "count(*)"),
    "bag_sizes": ("array<int>", "bag_audit", "sort_array(collect_set(declared_size))"),
    "size_mismatch_bags": ("bigint", "bag_audit", "count_if(size_mismatch)"),
    "mixed_label_bags": ("bigint", "bag_audit", "count_if(is_mixed)"),
    "columns_with_nulls": ("int", "null_report", "count(*)"),
    "interviewers": ("bigint", "interviewer_purity", "count(*)"),
    "rows_per_interviewer": ("double", "interviewer_purity", "avg(n_rows)"),
    "single_class_interviewers": (
        "bigint",
        "interviewer_purity",
        "count_if(single_class)",
    ),
}


def _build_summary(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Build a single row of summary metrics. Metrics from skipped reports are null."""
    exprs_by_table: dict[str, list[str]] = {}
    for name, (_, table, aggregate) in SUMMARY_METRICS.items():
        if table in tables:
            exprs_by_table.setdefault(table, []).append(f"{aggregate} as {name}")
    rows = run_concurrently(
        spark,
        [
            tables[table].selectExpr(*aggregates).first
            for table, aggregates in exprs_by_table.items()
        ],
    )
    metric_values = {
        name: value for row in rows for name, value in row.asDict().items()
    }
    schema = ", ".join(
        f"{name} {data_type}" for name, (data_type, _, _) in SUMMARY_METRICS.items()
    )
    return create_local_dataframe(
        spark, [[metric_values.get(name) for name in SUMMARY_METRICS]], schema
    )


def profile_survey(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each profiling report to its own table and return a one-row summary.

    The only required input columns are ``bag_id``, ``person_idx``, ``bag_size`` and ``label``.
    """
    output_dir = resolve_output_dir(spark, output_dir, "profile")
    train = read_table(spark, data_dir, "survey_train", delivered_only=True)
    test = read_table(spark, data_dir, "survey_test", delivered_only=True)
    audit_df, value_counts = run_concurrently(
        spark,
        [
            lambda: write_table(
                households.audit_households(train), output_dir, "bag_audit"
            ),
            lambda: checkpoint(
                numeric.value_counts_by_class(
                    repartition_small_input(train), numeric_columns(train)
                )
            ),
        ],
    )

    builders = {
        name: (
            partial(report.build, train, counted=value_counts)
            if report.shares_counts
            else partial(report.build, train)
        )
        for name, report in PERSON_REPORTS.items()
        if set(report.needs) <= set(train.columns)
    }
    builders |= {
        name: partial(build, audit_df) for name, build in HOUSEHOLD_REPORTS.items()
    }
    builders["null_report"] = partial(columns.missing_values, train, test)

    def write_report(name: str) -> DataFrame:
        return write_table(builders[name](), output_dir, name)

    report_tables = dict(
        zip(
            builders,
            run_concurrently(spark, [partial(write_report, name) for name in builders]),
        )
    )
    summary = _build_summary(
        spark, {"train": train, "test": test, "bag_audit": audit_df, **report_tables}
    )
    return write_table(summary, output_dir, "summary")
