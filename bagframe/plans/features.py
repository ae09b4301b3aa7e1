"""Jobs that build model-ready features from raw person records and apply the fitted state to new households."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from bagframe.concurrency import run_concurrently
from bagframe.features import members
from bagframe.features.feature_sets import (
    CATEGORIES_ONLY,
    HOUSEHOLD_V3,
    PERSON_TARGETED,
    PERSON_V1,
    PERSON_V2,
    FeatureSet,
)
from bagframe.features.preprocessing import (
    DESCRIPTIVE_KINDS,
    Preprocessor,
    TrainingRows,
    assemble,
    read_state,
    training_features,
)
from bagframe.features.selection import mutual_information
from bagframe.features.store import FeatureStore
from bagframe.functions.classes import class_code
from bagframe.operators.joins import join_lookup
from bagframe.operators.versions import messages_to_persons, get_latest_messages
from bagframe.sources.sinks import write_table
from bagframe.sources.tables import read_table, read_test, read_train, union_splits
from bagframe.sources.workspace import checkpoint, resolve_output_dir


def _prepare_features(
    spark: SparkSession, data_dir: str, output_dir: str | None, feature_set: FeatureSet
) -> DataFrame:
    """Save the features of both splits with their fitted state, export them as CSV, and return their union."""
    store = FeatureStore(
        spark, resolve_output_dir(spark, output_dir, f"features-{feature_set.name}")
    )
    training_rows, test_rows = run_concurrently(
        spark,
        [
            partial(TrainingRows.of, feature_set, read_train(spark, data_dir)),
            partial(assemble, feature_set, read_test(spark, data_dir)),
        ],
    )
    store.save(training_rows, test_rows, csv=True)
    return union_splits(store.read("train").drop("signal_bonus"), store.read("test"))


def prepare_features_v1(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build 54 features per person from their record and household statistics, fitting encodings, caps and medians on train."""
    return _prepare_features(spark, data_dir, output_dir, PERSON_V1)


def prepare_features_v2(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build 80 features per person and a sample weight, both designed to improve recall on the ``lower`` class."""
    return _prepare_features(spark, data_dir, output_dir, PERSON_V2)


def prepare_features_targeted(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build 60 features per person: the 54 base features and six targeted household ratios."""
    return _prepare_features(spark, data_dir, output_dir, PERSON_TARGETED)


def prepare_features_v3(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build 42 features per household, the grain at which labels are assigned."""
    return _prepare_features(spark, data_dir, output_dir, HOUSEHOLD_V3)


def person_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 28 derived person features that need no fitting, without capping or imputation."""
    formulas = (
        members.PERSON_FORMULAS | members.HARDSHIP_FORMULAS | members.CONTEXT_FORMULAS
    )
    persons_df = members.with_household_statistics(
        read_train(spark, data_dir), members.CONTEXT_STATISTICS
    )
    return persons_df.selectExpr(
        "row_id",
        "bag_id",
        *(f"double({formulas[name]}) as {name}" for name in sorted(formulas)),
    )


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ordinal, label or target encoding, fitted on train, to the ten categorical columns of both splits.

    Nothing is imputed. Null or unseen values map to null (ordinal), -1 (label) or the global mean (target).
    """
    train_df = read_train(spark, data_dir)
    id_cols = CATEGORIES_ONLY.id_columns
    encoder = Preprocessor.fit_categories(TrainingRows.of(CATEGORIES_ONLY, train_df))
    return union_splits(
        encoder.transform(
            train_df.withColumn("y", class_code()), [*id_cols, "y"], fill=False
        ),
        encoder.transform(read_test(spark, data_dir), fill=False),
    )


def _fit_and_save_state(spark: SparkSession, data_dir: str, output_dir: str) -> str:
    state_dir = f"{output_dir}/state"
    Preprocessor.fit(PERSON_V1, read_train(spark, data_dir)).save(state_dir)
    return state_dir


def save_fitted_artifacts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the preprocessor for the 54 person features on train, save its state, and read back the fitted values."""
    state_dir = _fit_and_save_state(
        spark, data_dir, resolve_output_dir(spark, output_dir, "fitted-state")
    )
    return (
        read_state(spark, state_dir)
        .filter(~col("kind").isin(*DESCRIPTIVE_KINDS))
        .drop("n_rows")
    )


def apply_saved_artifacts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Write features for new households in the feed using a saved preprocessor state, without refitting.

    If ``state_dir`` is not given, the state is first fitted on train and saved.
    """
    output_dir = resolve_output_dir(spark, output_dir, "new-households")
    preprocessor = Preprocessor.load(
        spark, state_dir or _fit_and_save_state(spark, data_dir, output_dir)
    )
    known_households_df = read_train(spark, data_dir).select("bag_id").distinct()
    feed_persons_df = messages_to_persons(
        get_latest_messages(
            read_table(spark, data_dir, "survey_feed", delivered_only=True)
        )
    )
    new_persons_df = checkpoint(
        join_lookup(feed_persons_df, known_households_df, ["bag_id"], how="left_anti")
    )
    features_df = preprocessor.transform(
        new_persons_df, carried=["bag_id", "person_idx", "message_id"]
    )
    return write_table(features_df, output_dir, "features")


def mutual_information_ranking(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the 80 person features by mutual information with the label, and write a training table with the top 60."""
    output_dir = resolve_output_dir(spark, output_dir, "mutual-information")
    train_df = training_features(PERSON_V2, read_train(spark, data_dir))
    ranking_df = write_table(
        mutual_information(train_df, PERSON_V2.features), output_dir, "ranking"
    )
    selected_features = sorted(
        row.feature for row in ranking_df.filter("selected").collect()
    )
    write_table(
        train_df.filter("y is not null").selectExpr(
            "row_id", "bag_id", "y", *selected_features
        ),
        output_dir,
        "train",
    )
    return ranking_df
