"""Household aggregates and within-household person features, before outlier capping and imputation."""

from pyspark.sql import DataFrame, SparkSession

from bagframe.features import members
from bagframe.features.feature_sets import HOUSEHOLD_CAPITAL_FEATURES
from bagframe.features.households import (
    BELOW_MEAN_EDUCATION,
    CAPITAL_MEASURES,
    DISTINCT_COUNT_COLUMNS,
    MEMBER_CONDITIONS,
    MODE_COLUMNS,
    aggregate_households,
    statistic_names,
)
from bagframe.sources.tables import read_train

BAG_STATISTIC_COLUMNS = (
    "n_rows",
    "bag_size",
    *statistic_names(("education", "age", "hours"), ("mean", "std", "range")),
    *HOUSEHOLD_CAPITAL_FEATURES,
    *statistic_names(CAPITAL_MEASURES, ["std"]),
    "bag_duration_mean",
    *DISTINCT_COUNT_COLUMNS,
    "bag_has_capital_activity",
)

COMPOSITION_RATIO_COLUMNS = (
    "n_rows",
    *(f"bag_{group}_ratio" for group in MEMBER_CONDITIONS),
    BELOW_MEAN_EDUCATION,
    "bag_capital_activity_ratio",
    "bag_dependency_ratio",
)


def bag_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and distinct counts over each household's members."""
    return aggregate_households(read_train(spark, data_dir), BAG_STATISTIC_COLUMNS)


def bag_composition_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each household's education, employment, age and capital ratios, and dependants per full-time worker."""
    return aggregate_households(read_train(spark, data_dir), COMPOSITION_RATIO_COLUMNS)


def bag_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mode of each categorical column per household, breaking ties by the smallest value."""
    return aggregate_households(read_train(spark, data_dir), list(MODE_COLUMNS))


def bag_percentile_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's within-household percentile rank for education, capital gain and age."""
    return members.with_percentile_ranks(read_train(spark, data_dir))


def bag_leader_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each household's most educated member and primary earner, and add deviations from the household mean."""
    return members.with_leader_flags(read_train(spark, data_dir))
