"""Jobs that run individual fitted preprocessing steps, for inspection or standalone use."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from bagframe.domain import (
    CAPITAL_COLUMNS,
    LOW_CARDINALITY_COLUMNS,
    HIGH_CARDINALITY_COLUMNS,
)
from bagframe.features.members import with_person_features
from bagframe.functions.classes import class_code
from bagframe.operators.encoding import (
    compute_target_stats,
    compare_codes,
    fit_target_encodings,
    with_frequency_encodings,
)
from bagframe.operators.limits import approximate_quantiles, fit_limits
from bagframe.sources.tables import read_test, read_train, union_splits

TARGET_ENCODED_COLUMNS = (*HIGH_CARDINALITY_COLUMNS, "interviewer_id")
FREQUENCY_ENCODED_COLUMNS = (
    "occupation",
    "workclass",
    "native_country",
    "interviewer_id",
)

# The quartiles and the two conventional outlier caps, in thousandths.
APPROX_QUANTILES_PER_MILLE = (250, 500, 750, 990, 995)


def category_code_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alphabetical label encodings fitted on train, flagging those that would differ if fitted on test."""
    return compare_codes(
        union_splits(read_train(spark, data_dir), read_test(spark, data_dir)),
        LOW_CARDINALITY_COLUMNS,
    )


def target_encoding_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute smoothed target encodings for the high-cardinality columns and ``interviewer_id``."""
    persons_df = read_train(spark, data_dir).withColumn("y", class_code())
    return fit_target_encodings(
        *compute_target_stats(persons_df, TARGET_ENCODED_COLUMNS)
    )


def frequency_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode high-cardinality columns in both splits as each value's relative frequency in train."""
    train_df = read_train(spark, data_dir)
    # Prune columns early: rows with a rare category are materialized with all their columns before the shuffle.
    persons_df = union_splits(train_df, read_test(spark, data_dir)).select(
        "split", "row_id", *FREQUENCY_ENCODED_COLUMNS
    )
    encoded_df = with_frequency_encodings(
        persons_df, train_df, FREQUENCY_ENCODED_COLUMNS
    )
    return encoded_df.select(
        "split", "row_id", *(f"{column}_freq" for column in FREQUENCY_ENCODED_COLUMNS)
    )


def clip_and_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap capital columns and impute numeric nulls in both splits, counting the capped and imputed values per row."""
    train_df = read_train(spark, data_dir)
    columns = [
        *CAPITAL_COLUMNS,
        "education_num",
        "hours_per_week",
        "year_of_birth",
        "survey_duration_mins",
    ]
    limits = fit_limits(train_df, columns, capped=CAPITAL_COLUMNS)
    return union_splits(train_df, read_test(spark, data_dir)).select(
        "split",
        "row_id",
        *map(limits.applied, columns),
        limits.count_capped().alias("n_capped"),
        expr(" + ".join(f"int({column} is null)" for column in columns)).alias(
            "n_filled"
        ),
    )


def approx_clip_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and outlier caps in a single cheap scan, with a rank error of at most 0.05%."""
    ratio_cols = ["capital_ratio", "capital_per_hour"]
    columns = [
        *CAPITAL_COLUMNS,
        *ratio_cols,
        "hours_per_week",
        "year_of_birth",
        "survey_duration_mins",
    ]
    persons_df = with_person_features(read_train(spark, data_dir), *ratio_cols)
    return approximate_quantiles(persons_df, columns, APPROX_QUANTILES_PER_MILLE)
