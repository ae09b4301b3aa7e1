"""Cross-validation of many models on a large table, with all folds and settings sharing the same passes over the data.

Spark ML spends nearly all its time copying the data for each fit and scanning that copy for each level of each tree.
"""

import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from bagframe.domain import CLASS_CODES, LOWER
from bagframe.models import newton, trees
from bagframe.models.blocks import LEFT_OUT, FitSpec, to_numpy
from bagframe.models.learners import Learner
from bagframe.sources.workspace import checkpoint

if TYPE_CHECKING:
    from bagframe.models.validation import Fold

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LOWER_OR_NOT = (1, 0, 0)
UPPER_OR_MIDDLE = (LEFT_OUT, 0, 1)


@dataclass(frozen=True, eq=False)
class SharedRecipe:
    """A recipe that exposes its training configuration, so it can share data passes with other folds and recipes.

    ``alone`` runs the recipe on a single fold. ``finish`` converts ``scores``, an array of per-target probabilities,
    into the same output columns that ``alone`` adds.
    """

    alone: Callable[["Fold"], DataFrame]
    learner: Learner
    weight: Column | Callable[["Fold"], Column]
    targets: Sequence[int]
    finish: Callable[[DataFrame], DataFrame]

    def __call__(self, fold: "Fold") -> DataFrame:
        return self.alone(fold)

    def suits(self, fold: "Fold") -> bool:
        """Return whether the fold can be trained in shared passes.

        Unsupported settings and folds with only lower-class training rows fall back to Spark ML.
        """
        settings = self.learner.settings(fold.training.sparkSession)
        if self.learner.estimator is LogisticRegression:
            return self.targets == CLASS_CODES and newton.can_solve(
                settings, fold.class_sizes
            )
        is_tree = self.learner.estimator in (RandomForestClassifier, GBTClassifier)
        return (
            is_tree
            and trees.supports_params(settings)
            and sum(fold.class_sizes) > fold.class_sizes[LOWER]
        )

    def stages(self) -> list[Sequence[int]]:
        """Return the target mapping of each model to train. Three-class boosting needs a chain of two binary models."""
        is_chain = (
            self.learner.estimator is GBTClassifier and self.targets == CLASS_CODES
        )
        return [LOWER_OR_NOT, UPPER_OR_MIDDLE] if is_chain else [self.targets]


def _combine_stage_probabilities(
    first: np.ndarray, second: np.ndarray | None = None
) -> np.ndarray:
    return first if second is None else np.hstack([first[:, 1:], first[:, :1] * second])


def _score_folds(
    df: DataFrame, base_cols: Sequence[str], models_by_fold: dict[int, list[list]]
) -> DataFrame:
    """Score each fold's rows, returning ``base_cols`` and one column per recipe: ``scores_0``, ``scores_1``, ..."""
    score_cols = [
        f"scores_{index}" for index in range(max(map(len, models_by_fold.values())))
    ]
    feature_cols = {
        fold: chains[0][0].fit.features for fold, chains in models_by_fold.items()
    }

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold, chains in models_by_fold.items():
                if not len(fold_batch := batch.filter(to_numpy(batch["fold"]) == fold)):
                    continue
                features, scored = to_numpy(
                    fold_batch[feature_cols[fold]]
                ), fold_batch.select(base_cols)
                model_by_type = {type(chain[0]): chain[0] for chain in chains}
                inputs = {
                    model_type: model.inputs(features)
                    for model_type, model in model_by_type.items()
                }
                for name, chain in zip(score_cols, chains):
                    scores = _combine_stage_probabilities(
                        *(model.probabilities(inputs[type(model)]) for model in chain)
                    )
                    offsets = np.arange(
                        0, scores.size + 1, scores.shape[1], dtype=np.int32
                    )
                    scored = scored.append_column(
                        name, pa.ListArray.from_arrays(offsets, scores.ravel())
                    )
                yield scored

    schema = df.select(
        *base_cols,
        *(lit(None).cast("array<double>").alias(name) for name in score_cols),
    ).schema
    return checkpoint(
        df.select(*base_cols, *sorted(set(feature_cols.values()))).mapInArrow(
            score_batches, schema
        )
    )


def held_out(
    rows: DataFrame, key: str, folds: Sequence["Fold"], recipes: Sequence[SharedRecipe]
) -> DataFrame:
    """Return the folds' rows with each recipe's out-of-fold scores and without the feature columns."""
    feature_dtypes = {
        name: dtype for name, dtype in rows.dtypes if name.startswith("features")
    }
    base_cols = [
        name for name in rows.columns if name not in (*feature_dtypes, "signal_bonus")
    ]
    weights = {}
    chains_by_fold = {fold.number: [] for fold in folds}

    def register_weight(recipe: SharedRecipe, fold: "Fold") -> str:
        """Register the recipe's weight column and return its name. Fits with the same weight share a column."""
        first_index = next(
            index
            for index, other in enumerate(recipes)
            if other.weight is recipe.weight
        )
        is_fixed = isinstance(recipe.weight, Column)
        name = (
            f"weight_{first_index}"
            if is_fixed
            else f"weight_{first_index}_{fold.number}"
        )
        weights[name] = (recipe.weight if is_fixed else recipe.weight(fold)).cast(
            "float"
        )
        return name

    for index, recipe in enumerate(recipes):
        settings = recipe.learner.all_settings(rows.sparkSession)
        for fold in folds:
            features_col = (
                "features"
                if "features" in feature_dtypes
                else f"features_{fold.number}"
            )
            fit_args = (
                settings,
                features_col,
                register_weight(recipe, fold),
                fold.number,
            )
            chain = [
                FitSpec(f"fit_{index}_{fold.number}_{targets}", *fit_args, targets)
                for targets in recipe.stages()
            ]
            chains_by_fold[fold.number].append(chain)
    fits = [
        fit for chains in chains_by_fold.values() for chain in chains for fit in chain
    ]

    arrays = {
        name: vector_to_array(col(name), "float32")
        for name, dtype in feature_dtypes.items()
        if dtype == "vector"
    }
    prepared_df = rows.withColumns(
        arrays | {"ticket": expr(f"int(shiftright(xxhash64({key}), 32))")}
    )
    try:
        labelled_df = (
            prepared_df.persist(StorageLevel.DISK_ONLY)
            .filter("y is not null")
            .withColumns(weights)
        )
        labelled_df = labelled_df.selectExpr(
            "ticket",
            "tinyint(fold) as fold",
            "tinyint(y) as y",
            *feature_dtypes,
            *weights,
        )
        n_rows = max(sum(fold.class_sizes) for fold in folds)
        tree_fits, logistic_fits = (
            [fit for fit in fits if ("maxDepth" in fit.settings) == is_tree]
            for is_tree in (True, False)
        )
        trained_models = (
            trees.train(labelled_df, n_rows, tree_fits) if tree_fits else []
        )
        trained_models += (
            newton.train(labelled_df, logistic_fits) if logistic_fits else []
        )
        models = {model.fit.name: model for model in trained_models}
        models_by_fold = {
            fold: [[models[fit.name] for fit in chain] for chain in chains]
            for fold, chains in chains_by_fold.items()
        }
        return _score_folds(prepared_df, base_cols, models_by_fold)
    finally:
        prepared_df.unpersist()
