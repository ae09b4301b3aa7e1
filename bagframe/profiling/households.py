"""Household data quality reports: size mismatches, label consistency and train/test distribution shift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, desc, expr

from bagframe.domain import CLASSES
from bagframe.functions.aggregates import first_non_null
from bagframe.functions.classes import class_code, class_counts, class_shares
from bagframe.operators.columns import existing_columns
from bagframe.operators.counts import value_counts, with_global_aggregates
from bagframe.operators.ordering import report_rank
from bagframe.operators.quantiles import box_statistics, summary_statistics
from bagframe.sources.tables import create_local_dataframe

TOP_N_COMBINATIONS = 10

# Columns whose per-household means are compared across splits, in addition to household size.
COMPOSITION_COLUMNS = (
    "education_num",
    "hours_per_week",
    "year_of_birth",
    "capital_gain",
    "capital_loss",
)


def audit_households(persons: DataFrame) -> DataFrame:
    """Return each household's declared size, actual size and distinct member labels.

    A household is flagged as mixed if it has multiple distinct labels or a label that is not a single lowercase word.
    """
    return (
        persons.filter("bag_id is not null")
        .withColumn("y", class_code())
        .groupBy("bag_id")
        .agg(
            first_non_null(col("bag_size")).alias("declared_size"),
            count("person_idx").alias("n_members"),
            count("label").alias("n_labelled"),
            expr(
                "if(count(label) > 0, array_join(sort_array(collect_set(label)), ', '), null) as labels"
            ),
            *class_counts(),
        )
        .select(
            "bag_id",
            "declared_size",
            "n_members",
            expr("not (declared_size <=> n_members) as size_mismatch"),
            "labels",
            expr(r"coalesce(labels not rlike r'\A[a-z]+\z', false) as is_mixed"),
            *class_shares("n_labelled"),
        )
    )


def size_distribution(audited: DataFrame) -> DataFrame:
    """Count households by declared size and by actual size."""
    return (
        audited.selectExpr(
            "size_mismatch",
            "stack(2, 'declared', bigint(declared_size), 'actual', n_members) as (measure, size)",
        )
        .filter("size is not null")
        .groupBy("measure", "size")
        .agg(
            count("*").alias("n_bags"), count_if("size_mismatch").alias("n_mismatched")
        )
    )


def size_by_class(audited: DataFrame) -> DataFrame:
    """Return box plot statistics of declared household size per class.

    A household is counted once for each class present among its members.
    """
    present_classes_sql = ", ".join(
        f"if({name}_share > 0, '{name}', null)" for name in CLASSES
    )
    counts = (
        audited.selectExpr(
            "double(declared_size) as value",
            f"explode(array({present_classes_sql})) as label",
        )
        .filter("label is not null")
        .groupBy("label", "value")
        .agg(count("*").alias("n_rows"))
    )
    return box_statistics(counts, ["label"]).withColumnRenamed("n", "n_bags")


def mixed_label_combinations(audited: DataFrame) -> DataFrame:
    """Return the most frequent label combinations among mixed-label households."""
    combination_counts = audited.groupBy("labels", "is_mixed").agg(
        count("*").alias("n_bags")
    )
    sort_order = [desc("n_bags"), "labels"]
    return (
        with_global_aggregates(combination_counts, all_bags=F.sum("n_bags"))
        .filter("is_mixed")
        .orderBy(*sort_order)
        .limit(TOP_N_COMBINATIONS)
        .withColumn("combination_rank", report_rank(*sort_order))
        .selectExpr(
            "labels",
            "n_bags",
            "combination_rank",
            "100 * n_bags / all_bags as pct_of_bags",
        )
    )


def compare_composition(splits: DataFrame) -> DataFrame:
    """Compare summary statistics of household measures between train and test.

    ``shift`` is the test mean minus the train mean, in units of the train standard deviation.
    """
    mean_columns = existing_columns(splits, COMPOSITION_COLUMNS)
    measures = ["n_rows", *mean_columns]
    households = (
        splits.filter("bag_id is not null")
        .groupBy("split", "bag_id")
        .agg(
            count("*").alias("n_rows"),
            *(avg(column).alias(column) for column in mean_columns),
        )
    )
    placeholder_rows = create_local_dataframe(
        splits.sparkSession,
        [
            (split, measure, None, 0)
            for split in ("train", "test")
            for measure in measures
        ],
        "split string, feature string, value double, n_rows bigint",
    )
    counts = value_counts(households, measures, by=["split"]).unionByName(
        placeholder_rows
    )
    summary = summary_statistics(counts, ["split", "feature"]).withColumnsRenamed(
        {"feature": "measure", "n": "bags"}
    )
    pivot_exprs = [
        expr(f"max(if(split = '{split}', {statistic}, null)) as {split}_{statistic}")
        for statistic in ("bags", "mean", "std", "median")
        for split in ("train", "test")
    ]
    shift = expr("try_divide(test_mean - train_mean, train_std)")
    return summary.groupBy("measure").agg(*pivot_exprs).withColumn("shift", shift)
