"""Cross-validation datasets with ids, ``fold``, ``y`` and feature arrays."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import Column, DataFrame

from bagframe.concurrency import run_concurrently
from bagframe.domain import N_FOLDS
from bagframe.features.feature_sets import HOUSEHOLD_V3, FeatureSet
from bagframe.features.preprocessing import Preprocessor, TrainingRows
from bagframe.models.learners import feature_array, feature_vector
from bagframe.models.validation import Fold, cached_training_table
from bagframe.operators.counts import class_sizes
from bagframe.operators.encoding import OutOfFoldEncoder, encoded_name
from bagframe.operators.folds import assign_folds_round_robin, with_balanced_fold
from bagframe.operators.limits import fit_out_of_fold_limits
from bagframe.sources.workspace import checkpoint


def build_person_dataset(
    train_features: DataFrame, feature_set: FeatureSet
) -> DataFrame:
    """Return the labelled persons that have a household, assigned to folds of nearly equal size."""
    labelled = train_features.filter("y is not null").withColumn(
        "features", feature_array(feature_set.features)
    )
    return with_balanced_fold(labelled).select(
        "row_id", "bag_id", "fold", "y", "signal_bonus", "features"
    )


def build_household_dataset(train_features: DataFrame) -> DataFrame:
    """Return the labelled households with their precomputed features, assigned to folds of nearly equal size."""
    labelled = train_features.filter("y is not null").selectExpr(
        "*", "bag_size as n_rows"
    )
    return assign_folds_round_robin(labelled).select(
        "bag_id", "fold", "y", feature_array(HOUSEHOLD_V3.features).alias("features")
    )


def refitted_household_dataset(training: TrainingRows) -> DataFrame:
    """Return the labelled households with one feature array per fold, using out-of-fold encodings and medians.

    Household statistics do not depend on labels or on other households, so all folds share them.
    """
    feature_set = training.feature_set
    households = assign_folds_round_robin(
        training.assembled.filter("y is not null")
    ).selectExpr(
        "*", *(f"{formula} as {name}" for name, formula in feature_set.formulas.items())
    )
    encoded_cols = set(map(encoded_name, feature_set.target_encoded))
    numeric_cols = [name for name in feature_set.features if name not in encoded_cols]
    limits, encoded = run_concurrently(
        households.sparkSession,
        [
            lambda: fit_out_of_fold_limits(
                households, numeric_cols, capped=()
            ).collect(),
            lambda: OutOfFoldEncoder(households, feature_set.target_encoded).attach(
                households, row_key="bag_id"
            ),
        ],
    )
    medians = {(row.fold, row.feature): row.median for row in limits}

    def build_out_of_fold_features(fold: int) -> Column:
        feature_exprs = [
            (
                f"{name}[{fold}]"
                if name in encoded_cols
                else f"coalesce({name}, double('{medians[fold, name]!r}'))"
            )
            for name in feature_set.features
        ]
        return feature_array(feature_exprs).alias(f"features_{fold}")

    return encoded.select(
        "bag_id", "fold", "y", *map(build_out_of_fold_features, range(N_FOLDS))
    )


@contextmanager
def refitted_person_fold(
    persons: TrainingRows, number: int, *shown: str
) -> Iterator[Fold]:
    """Yield one fold of assembled persons, preprocessed like a test split.

    Category codes, encodings, caps and medians are fitted on the other folds. The held-out rows also include the
    ``shown`` features as plain columns.
    """
    train_split = persons.assembled.filter(f"fold != {number}")
    preprocessor, features = Preprocessor.fit_transform(
        replace(persons, assembled=train_split, categorical=train_split)
    )
    passthrough_cols = ["row_id", "bag_id", "fold", "y"]
    feature_cols = persons.feature_set.features
    held_out = preprocessor.finish(
        persons.assembled.filter(f"fold = {number} and y is not null"),
        carried=passthrough_cols,
    )
    labelled = features.filter("y is not null")
    if not any(class_counts := class_sizes(labelled)):
        raise ValueError(f"There are no labelled persons outside fold {number}")
    train_df = labelled.select(
        "row_id", "y", feature_array(feature_cols).alias("features")
    )
    held_out = checkpoint(
        held_out.select(
            *passthrough_cols, *shown, feature_vector(feature_cols).alias("features")
        )
    )
    with cached_training_table(train_df, ["row_id"], sum(class_counts)) as training:
        yield Fold(number, training, held_out, class_counts)
