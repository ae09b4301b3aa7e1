"""Household-grouped cross-validation folds and out-of-fold preprocessing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from bagframe.domain import N_FOLDS
from bagframe.features.feature_sets import PERSON_CAPITAL_FEATURES
from bagframe.features.households import MODE_COLUMNS, aggregate_households
from bagframe.features.members import with_person_features
from bagframe.functions.aggregates import household_class
from bagframe.functions.classes import class_code
from bagframe.operators import folds
from bagframe.operators.encoding import OutOfFoldEncoder, encoded_name
from bagframe.operators.limits import fit_out_of_fold_limits
from bagframe.plans.encodings import TARGET_ENCODED_COLUMNS
from bagframe.sources.tables import read_table, read_train
from bagframe.sources.workspace import checkpoint

CANDIDATE_SMOOTHINGS = (1, 3, 10, 30, 100)


def group_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign households to five size-balanced folds."""
    return folds.balanced_folds(read_train(spark, data_dir))


def stratified_group_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign households to five folds, stratified by class and household size."""
    return folds.stratified_folds(read_train(spark, data_dir))


def stable_group_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each person a fold by household hash, so assignments stay stable as data is added."""
    return read_train(spark, data_dir).select(
        "row_id", "bag_id", folds.hashed_fold().alias("fold")
    )


def fold_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check logged cross-validation runs for households split across folds, and report fold sizes and class shares."""
    return folds.audit_folds(read_table(spark, data_dir, "holdout_scores"))


def _read_labelled_with_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    persons = folds.with_balanced_fold(read_train(spark, data_dir))
    return persons.select(
        "row_id", "bag_id", "fold", class_code().alias("y"), *TARGET_ENCODED_COLUMNS
    ).filter("y is not null")


def out_of_fold_target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode each labelled training person using only labels from other folds, to avoid target leakage."""
    labelled_df = checkpoint(_read_labelled_with_folds(spark, data_dir))
    encoded_df = OutOfFoldEncoder(labelled_df, TARGET_ENCODED_COLUMNS).attach(
        labelled_df
    )
    encoding_exprs = (
        f"{name}[fold] as {name}" for name in map(encoded_name, TARGET_ENCODED_COLUMNS)
    )
    return encoded_df.selectExpr("row_id", "bag_id", "fold", "y", *encoding_exprs)


def smoothing_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each column's smoothing values by out-of-fold MSE, against a global-mean baseline."""
    encoder = OutOfFoldEncoder(
        _read_labelled_with_folds(spark, data_dir), TARGET_ENCODED_COLUMNS
    )
    return encoder.compare_smoothings(CANDIDATE_SMOOTHINGS)


def fold_fitted_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit outlier caps and medians for the capital features on each fold's training rows."""
    persons = folds.with_balanced_fold(read_train(spark, data_dir))
    features_df = with_person_features(
        persons, "net_capital_clean", "capital_ratio", "capital_per_hour"
    )
    return fit_out_of_fold_limits(
        features_df, PERSON_CAPITAL_FEATURES, capped=PERSON_CAPITAL_FEATURES
    )


def fold_bag_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode household modes, returning one row per labelled household and held-out fold."""
    aggregated_df = checkpoint(
        aggregate_households(
            read_train(spark, data_dir), ["n_rows", *MODE_COLUMNS], [household_class()]
        )
    )
    households = folds.assign_folds_round_robin(aggregated_df).filter("y is not null")
    return (
        OutOfFoldEncoder(households, list(MODE_COLUMNS))
        .attach(households, row_key="bag_id")
        .withColumn("held_out_fold", explode(lit(list(range(N_FOLDS)))))
        .selectExpr(
            "held_out_fold",
            "bag_id",
            "fold = held_out_fold as is_validation",
            "y",
            *(
                f"{name}[held_out_fold] as {name}"
                for name in map(encoded_name, MODE_COLUMNS)
            ),
        )
    )
