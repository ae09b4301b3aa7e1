"""Household classifier jobs: cross-validation, feature importance, feature pruning and acceptance checks."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from bagframe.concurrency import run_concurrently
from bagframe.evaluation import metrics
from bagframe.features.feature_sets import HOUSEHOLD_V3, TARGETED_FEATURES
from bagframe.features.preprocessing import Preprocessor, TrainingRows
from bagframe.features.store import FeatureStore
from bagframe.functions.classes import by_class
from bagframe.functions.weights import HOUSEHOLD_CLASS_WEIGHTS
from bagframe.models import learners, recipes
from bagframe.models.datasets import refitted_household_dataset
from bagframe.models.learners import Learner, get_tree_learner
from bagframe.models.validation import (
    Recipe,
    cross_validation,
    max_parallel_steps,
    build_settings_table,
    tune_learner_memory,
    cached_training_table,
)
from bagframe.sources.sinks import write_csv, write_tables
from bagframe.sources.tables import read_train, create_local_dataframe
from bagframe.sources.workspace import resolve_output_dir

# Default for the ``model`` parameter of every job in this module: "forest" or "boostedTrees".
HOUSEHOLD_MODEL = learners.FOREST.name

HIGHLIGHTED_RANKS = 15

# Acceptance requires at least MIN_TARGETED_LEADERS targeted features in the top LEADING_RANKS by importance.
MIN_TARGETED_LEADERS, LEADING_RANKS = 3, 30

FeatureRanking = list[tuple[str, float]]


def _household_recipe(learner: Learner) -> Recipe:
    return recipes.multiclass_recipe(learner, by_class(HOUSEHOLD_CLASS_WEIGHTS))


def _read_training_households(spark: SparkSession, data_dir: str) -> TrainingRows:
    return TrainingRows.of(HOUSEHOLD_V3, read_train(spark, data_dir))


def _predict_out_of_fold(learner: Learner, households: TrainingRows) -> DataFrame:
    with cross_validation(refitted_household_dataset(households), "bag_id") as cv:
        (predictions,) = cv.held_out(_household_recipe(learner))
    return predictions


def _fit_and_rank_features(
    learner: Learner,
    train_features: DataFrame,
    feature_names: Sequence[str] = HOUSEHOLD_V3.features,
) -> FeatureRanking:
    labelled_df = train_features.filter("y is not null")
    train_df = labelled_df.select(
        "bag_id", "y", learners.feature_array(feature_names).alias("features")
    )
    n_rows = labelled_df.count()
    with cached_training_table(train_df, ["bag_id"], n_rows) as cached_df:
        model = tune_learner_memory(learner, cached_df.sparkSession, n_rows).fit(
            cached_df, by_class(HOUSEHOLD_CLASS_WEIGHTS)
        )
    return learners.ranked_importances(model, feature_names)


def _prepare_and_rank(learner: Learner, households: TrainingRows) -> FeatureRanking:
    _, features = Preprocessor.fit_transform(households)
    return _fit_and_rank_features(learner, features)


def _validate_and_refit(
    learner: Learner, households: TrainingRows, refit: Callable[[], FeatureRanking]
) -> tuple[DataFrame, FeatureRanking]:
    """Run cross-validation and the refit, concurrently only if two copies of the households fit in memory."""
    spark = households.assembled.sparkSession
    steps = [partial(_predict_out_of_fold, learner, households), refit]
    predictions, ranking = run_concurrently(
        spark, steps, at_most=max_parallel_steps(spark, households.assembled.count())
    )
    return predictions, ranking


def _build_importance_table(spark: SparkSession, ranking: FeatureRanking) -> DataFrame:
    max_importance = ranking[0][1] or 1.0
    return create_local_dataframe(
        spark,
        [
            (
                name,
                importance,
                100 * importance / max_importance,
                rank,
                rank <= HIGHLIGHTED_RANKS,
                name in TARGETED_FEATURES,
            )
            for rank, (name, importance) in enumerate(ranking, start=1)
        ],
        "feature string, importance double, pct_of_max double, importance_rank int, "
        "in_top15 boolean, is_targeted boolean",
    )


def feature_importance(
    spark: SparkSession, data_dir: str, model: str = HOUSEHOLD_MODEL
) -> DataFrame:
    """Rank the 42 household features by importance in a model trained on all labelled households."""
    return _build_importance_table(
        spark,
        _prepare_and_rank(
            get_tree_learner(model), _read_training_households(spark, data_dir)
        ),
    )


def train_stability_v3(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features_dir: str | None = None,
    model: str = HOUSEHOLD_MODEL,
) -> DataFrame:
    """Cross-validate the household model, write its reports, and return the held-out predictions.

    Each fold is preprocessed from the raw person records, so its labels cannot leak into its encodings. The final
    refit uses the household features saved in ``features_dir``; if that is omitted, they are built and saved first.
    """
    output_dir = resolve_output_dir(spark, output_dir, "household-model")
    learner = get_tree_learner(model)
    households = _read_training_households(spark, data_dir)

    def refit() -> FeatureRanking:
        store = FeatureStore(spark, features_dir or f"{output_dir}/features")
        if features_dir is None:
            store.save(households)
        return _fit_and_rank_features(learner, store.training_features(HOUSEHOLD_V3))

    predictions, ranking = _validate_and_refit(learner, households, refit)
    write_tables(
        output_dir,
        results=metrics.with_baseline_gains(metrics.score(predictions)),
        fold_scores=metrics.compute_fold_scores(predictions),
        confusion_matrix=metrics.confusion_cells(predictions),
        feature_importance=_build_importance_table(spark, ranking),
        model_settings=build_settings_table(spark, learner, HOUSEHOLD_CLASS_WEIGHTS),
    )
    write_csv(predictions, output_dir, "held_out_predictions")
    return predictions


@dataclass(frozen=True)
class AcceptanceCriterion:
    name: str
    threshold: float
    observed: float
    passed: bool


def evaluate_acceptance_criteria(
    macro_f1: float, lower_f1: float, fold_std: float, ranking: FeatureRanking
) -> list[AcceptanceCriterion]:
    """Evaluate the five submission criteria: two on F1, one on fold stability, two on targeted feature importance."""
    n_top_targeted = sum(
        name in TARGETED_FEATURES for name, _ in ranking[:LEADING_RANKS]
    )
    n_unused = sum(
        name in TARGETED_FEATURES and importance == 0 for name, importance in ranking
    )
    return [
        AcceptanceCriterion(
            "macro_f1",
            metrics.TARGET_MACRO_F1,
            macro_f1,
            macro_f1 > metrics.TARGET_MACRO_F1,
        ),
        AcceptanceCriterion(
            "lower_f1",
            metrics.TARGET_LOWER_F1,
            lower_f1,
            lower_f1 > metrics.TARGET_LOWER_F1,
        ),
        AcceptanceCriterion(
            "fold_std",
            metrics.STABLE_STD_THRESHOLD,
            fold_std,
            fold_std <= metrics.STABLE_STD_THRESHOLD,
        ),
        AcceptanceCriterion(
            "targeted_in_top30",
            MIN_TARGETED_LEADERS,
            n_top_targeted,
            n_top_targeted >= MIN_TARGETED_LEADERS,
        ),
        AcceptanceCriterion("targeted_unused", 0, n_unused, n_unused == 0),
    ]


def acceptance_check(
    spark: SparkSession, data_dir: str, model: str = HOUSEHOLD_MODEL
) -> DataFrame:
    """Train the household model and report whether it passes each acceptance criterion for submission."""
    learner = get_tree_learner(model)
    households = _read_training_households(spark, data_dir)
    predictions, ranking = _validate_and_refit(
        learner, households, partial(_prepare_and_rank, learner, households)
    )
    overall, first_fold = run_concurrently(
        spark,
        [
            metrics.score(predictions).first,
            metrics.compute_fold_scores(predictions).first,
        ],
    )
    criteria = evaluate_acceptance_criteria(
        overall.macro_f1, overall.f1_lower, first_fold.std_macro_f1, ranking
    )
    all_passed = all(criterion.passed for criterion in criteria)
    return create_local_dataframe(
        spark,
        [
            (c.name, c.threshold, c.observed, c.passed, all_passed, overall.n_rows)
            for c in criteria
        ],
        "criterion string, threshold double, observed double, passed boolean, ready boolean, n_bags bigint",
    )


def prune_unstable_features(
    spark: SparkSession, data_dir: str, model: str = HOUSEHOLD_MODEL
) -> DataFrame:
    """Drop the least important targeted feature and cross-validate again until fold scores are stable or none remain."""
    learner = get_tree_learner(model)
    households = _read_training_households(spark, data_dir)
    feature_names = HOUSEHOLD_V3.features
    selected_features = list(feature_names)
    result_rows = []
    train_features = None
    with cross_validation(refitted_household_dataset(households), "bag_id") as cv:
        for n_dropped in range(len(TARGETED_FEATURES) + 1):
            (predictions,) = cv.held_out(
                recipes.with_feature_subset(
                    _household_recipe(learner), feature_names, selected_features
                )
            )
            folds = sorted(
                metrics.compute_fold_scores(predictions).collect(),
                key=lambda fold: fold.fold,
            )
            feature_to_drop = None
            if not folds[0].is_stable and n_dropped < len(TARGETED_FEATURES):
                train_features = (
                    train_features or Preprocessor.fit_transform(households)[1]
                )
                ranking = _fit_and_rank_features(
                    learner, train_features, selected_features
                )
                _, feature_to_drop = min(
                    (importance, name)
                    for name, importance in ranking
                    if name in TARGETED_FEATURES
                )
            n_bags, fold_f1 = sum(fold.n_rows for fold in folds), [
                fold.macro_f1 for fold in folds
            ]
            result_rows.append(
                (
                    n_dropped,
                    len(selected_features),
                    n_bags,
                    fold_f1,
                    folds[0].std_macro_f1,
                    folds[0].is_stable,
                    feature_to_drop,
                )
            )
            if feature_to_drop is None:
                break
            selected_features.remove(feature_to_drop)
    return create_local_dataframe(
        spark,
        result_rows,
        "round_no int, n_features int, n_bags bigint, fold_macro_f1 array<double>, std_macro_f1 double, "
        "is_stable boolean, dropped_next string",
    )
