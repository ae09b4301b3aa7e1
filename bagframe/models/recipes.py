"""Cross-validation recipes, which train on a fold's training rows and score its held-out rows."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from bagframe.domain import CLASS_CODES, LOWER, UPPER
from bagframe.functions.classes import by_class, argmax_class
from bagframe.functions.weights import balanced_weight
from bagframe.models.learners import (
    Learner,
    to_probability_columns,
    select_features,
    with_scores,
)
from bagframe.models.shared_passes import LOWER_OR_NOT, UPPER_OR_MIDDLE, SharedRecipe
from bagframe.models.validation import Fold, Recipe, tune_learner_memory

# A sample weight column, or a function that builds one for a fold.
Weight = Column | Callable[[Fold], Column]


def balanced(fold: Fold) -> Column:
    """Return sample weights that give each class the same total weight in the fold's training rows."""
    return balanced_weight(fold.class_sizes)


def _resolve_weight(weight: Weight, fold: Fold) -> Column:
    return weight if isinstance(weight, Column) else weight(fold)


def _adapt_learner(learner: Learner, fold: Fold) -> Learner:
    return tune_learner_memory(
        learner, fold.training.sparkSession, sum(fold.class_sizes)
    )


def multiclass_recipe(learner: Learner, weight: Weight) -> Recipe:
    """Build a recipe that fits one multiclass model and adds ``p0``, ``p1``, ``p2`` and ``y_pred``."""

    def add_predictions(scored: DataFrame) -> DataFrame:
        return to_probability_columns(scored, "scores").withColumn(
            "y_pred", argmax_class()
        )

    def fit_and_score(fold: Fold) -> DataFrame:
        model = _adapt_learner(learner, fold).fit(
            fold.training, _resolve_weight(weight, fold)
        )
        return add_predictions(with_scores(model, fold.held_out, "scores"))

    return SharedRecipe(fit_and_score, learner, weight, CLASS_CODES, add_predictions)


def multiclass_recipes_by_weight(
    learner: Learner, weights: Iterable[Weight]
) -> list[Recipe]:
    """Build one ``multiclass_recipe`` for each weighting scheme."""
    return [multiclass_recipe(learner, weight) for weight in weights]


def _with_positive_probability(name: str, scored: DataFrame) -> DataFrame:
    return scored.withColumn(name, expr("scores[1]")).drop("scores")


def lower_against_rest(
    learner: Learner, weight: Weight, lower_factor: float = 1.0
) -> Recipe:
    """Build the first-stage recipe, which adds ``p_lower``. Lower-class weights are multiplied by ``lower_factor``."""

    def get_scaled_weight(fold: Fold) -> Column:
        return _resolve_weight(weight, fold) * by_class([lower_factor, 1.0, 1.0])

    def fit_and_score(fold: Fold) -> DataFrame:
        model = _adapt_learner(learner, fold).fit(
            fold.training, get_scaled_weight(fold), positive=LOWER
        )
        return _with_positive_probability(
            "p_lower", with_scores(model, fold.held_out, "scores")
        )

    return SharedRecipe(
        fit_and_score,
        learner,
        get_scaled_weight,
        LOWER_OR_NOT,
        partial(_with_positive_probability, "p_lower"),
    )


def upper_against_middle(learner: Learner, weight: Weight) -> Recipe:
    """Build the second-stage recipe, which adds ``p_upper``. It trains only on rows whose true label is not lower."""

    def fit_and_score(fold: Fold) -> DataFrame:
        if sum(fold.class_sizes) == fold.class_sizes[LOWER]:
            return fold.held_out.withColumn("p_upper", lit(0.5))
        non_lower_df = fold.training.filter(col("y") != LOWER)
        model = _adapt_learner(learner, fold).fit(
            non_lower_df, _resolve_weight(weight, fold), positive=UPPER
        )
        return _with_positive_probability(
            "p_upper", with_scores(model, fold.held_out, "scores")
        )

    return SharedRecipe(
        fit_and_score,
        learner,
        weight,
        UPPER_OR_MIDDLE,
        partial(_with_positive_probability, "p_upper"),
    )


def two_stage_recipes(
    learner: Learner, weight: Weight, lower_factor: float = 1.0
) -> tuple[Recipe, Recipe]:
    """Build the recipes for both stages.

    The stages are independent, so they can train concurrently. Use ``join_stages`` to combine their outputs.
    """
    return lower_against_rest(learner, weight, lower_factor), upper_against_middle(
        learner, weight
    )


def join_stages(
    first_stage_df: DataFrame, second_stage_df: DataFrame, join_key: str
) -> DataFrame:
    """Join the two stages' outputs so that each held-out row has both probabilities."""
    return first_stage_df.join(second_stage_df.select(join_key, "p_upper"), join_key)


def with_feature_subset(
    recipe: Recipe, names: Sequence[str], subset: Sequence[str]
) -> Recipe:
    """Wrap a recipe so that it uses only the given ``subset`` of the features in ``names``."""

    def run_on_subset(fold: Fold) -> DataFrame:
        training_df, held_out_df = (
            select_features(df, names, subset) for df in (fold.training, fold.held_out)
        )
        return recipe(replace(fold, training=training_df, held_out=held_out_df))

    return run_on_subset
