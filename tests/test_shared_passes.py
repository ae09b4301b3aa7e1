"""Tests for shared-pass training, which fits all folds and hyperparameter sets in the same scans of a large table."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from bagframe.domain import PROBABILITY_COLUMNS
from bagframe.functions.weights import CANDIDATE_CLASS_WEIGHTS, build_weighting_schemes
from bagframe.models import learners, recipes, trees
from bagframe.models.validation import Recipe, cross_validation

N_ROWS = 3_000
SMALL_FOREST = learners.FOREST.pin(numTrees=3, maxDepth=2)


@pytest.fixture
def sharing(spark) -> SparkSession:
    """Return a session that enables shared-pass training regardless of table size."""
    session = spark.newSession()
    session.conf.set("spark.bagframe.sharedPassRows", "0")
    return session


def make_noisy_df(spark: SparkSession, partitions: int = 2) -> DataFrame:
    """Build a dataset whose label depends on the first two of five features and on a latent variable."""
    random_exprs = [f"pmod(xxhash64(id, {seed}), 12)" for seed in range(6)]
    return spark.range(0, N_ROWS, numPartitions=partitions).select(
        "id",
        expr("int(id % 5) as fold"),
        expr(f"int(({' + '.join(random_exprs[:3])}) / 12) as y"),
        expr("if(y = 0, 1D + id % 3, 1D) as signal_bonus"),
        learners.feature_array(random_exprs[1:]).alias("features"),
    )


def held_out(
    df: DataFrame, *candidate_recipes: Recipe, n_folds: int = 5
) -> list[pd.DataFrame]:
    with cross_validation(df, "id") as cv:
        prediction_dfs = replace(cv, folds=cv.folds[:n_folds]).held_out(
            *candidate_recipes
        )
    return [
        prediction_df.toPandas().sort_values("id", ignore_index=True)
        for prediction_df in prediction_dfs
    ]


def forbid_individual_fits(monkeypatch) -> None:
    monkeypatch.setattr(
        learners.Learner,
        "fit",
        lambda *_, **__: pytest.fail("A model read the rows on its own"),
    )


def compute_probability_diffs(
    spark, shared_pass_session, monkeypatch, *candidate_recipes: Recipe
) -> list[np.ndarray]:
    """Return each recipe's absolute differences between shared-pass and Spark ML probabilities on the first fold."""
    baselines = held_out(make_noisy_df(spark), *candidate_recipes, n_folds=1)
    forbid_individual_fits(monkeypatch)
    abs_diffs = []
    for expected, actual in zip(
        baselines,
        held_out(make_noisy_df(shared_pass_session), *candidate_recipes),
        strict=True,
    ):
        assert actual.dtypes.equals(expected.dtypes) and actual.id.tolist() == list(
            range(N_ROWS)
        )
        diff = actual[actual.fold == 0].reset_index(drop=True) - expected
        assert not diff.y_true.any()
        abs_diffs.append(diff.filter(regex="^p").abs().to_numpy())
    return abs_diffs


def test_class_weighted_forests_approximate_individual_fits(
    spark, sharing, monkeypatch
):
    forest = learners.FOREST.pin(numTrees=20, maxDepth=6, featureSubsetStrategy="0.9")
    weights = [
        build_weighting_schemes(candidate)["class_signal"]
        for candidate in CANDIDATE_CLASS_WEIGHTS[2:]
    ]
    candidate_recipes = recipes.multiclass_recipes_by_weight(forest, weights)
    baselines = held_out(
        make_noisy_df(spark),
        *candidate_recipes,
        *recipes.multiclass_recipes_by_weight(forest.pin(seed=7), weights),
        n_folds=1,
    )
    forbid_individual_fits(monkeypatch)
    for actual, expected, reseeded in zip(
        held_out(make_noisy_df(sharing), *candidate_recipes, n_folds=1),
        baselines,
        baselines[2:],
    ):
        assert (actual - expected).p1.abs().mean() < 1.25 * (
            reseeded - expected
        ).p1.abs().mean()


def test_fold_probabilities_are_independent_of_partitioning_and_held_out_labels(
    sharing, monkeypatch
):
    forbid_individual_fits(monkeypatch)
    recipe = recipes.multiclass_recipe(SMALL_FOREST, recipes.balanced)
    cached_before = set(sharing.sparkContext._jsc.getPersistentRDDs())
    (first,) = held_out(make_noisy_df(sharing), recipe)
    monkeypatch.setattr(type(sharing.sparkContext), "defaultParallelism", 3)
    (second,) = held_out(
        make_noisy_df(sharing, partitions=5).withColumn(
            "y", expr("if(fold = 0, 2 - y, y)")
        ),
        recipe,
    )
    is_same = (
        first[list(PROBABILITY_COLUMNS)] == second[list(PROBABILITY_COLUMNS)]
    ).all(axis=1)
    assert is_same.equals(first.fold == 0)
    assert set(sharing.sparkContext._jsc.getPersistentRDDs()) <= cached_before


def test_unsupported_hyperparameter_falls_back_to_spark_ml(spark, sharing):
    recipe = recipes.multiclass_recipe(
        SMALL_FOREST.pin(impurity="entropy"), recipes.balanced
    )
    (expected,), (actual,) = (
        held_out(make_noisy_df(session), recipe, n_folds=1)
        for session in (spark, sharing)
    )
    assert expected.equals(actual)


def test_deterministic_boosting_trials_match_individual_fits(
    spark, sharing, monkeypatch
):
    gbt = learners.BOOSTED_TREES.pin(featureSubsetStrategy="1.0")
    trials = [
        gbt.pin(maxIter=8, maxDepth=1, stepSize=0.3),
        gbt.pin(maxIter=3, maxDepth=3, minInstancesPerNode=150, minInfoGain=0.01),
    ]
    for diff in compute_probability_diffs(
        spark,
        sharing,
        monkeypatch,
        *(recipes.multiclass_recipe(trial, recipes.balanced) for trial in trials),
    ):
        assert diff.max() < 1e-5


def test_boosting_uses_per_fold_features_and_scores_unlabeled_rows(
    sharing, monkeypatch
):
    forbid_individual_fits(monkeypatch)
    fold_features = [
        learners.feature_vector([f"(id + {fold}) % 3"]).alias(f"features_{fold}")
        for fold in range(5)
    ]
    df = sharing.range(600).selectExpr(
        "id", "int(id % 5) as fold", "if(id < 570, int(id % 3), null) as y"
    )
    gbt = learners.BOOSTED_TREES.pin(maxIter=2, maxDepth=2, subsamplingRate=0.6)
    (predictions,) = held_out(
        df.select("*", *fold_features), recipes.multiclass_recipe(gbt, recipes.balanced)
    )
    assert predictions.y_pred.tolist() == [row_id % 3 for row_id in range(600)]


def test_deterministic_tree_matches_individual_fit_for_each_weighting_scheme(
    spark, sharing, monkeypatch
):
    tree = learners.FOREST.pin(
        numTrees=1, maxDepth=5, featureSubsetStrategy="1.0", bootstrap=False
    )
    candidate_recipes = recipes.multiclass_recipes_by_weight(
        tree.pin(minInstancesPerNode=40), build_weighting_schemes().values()
    )
    for diff in compute_probability_diffs(
        spark, sharing, monkeypatch, *candidate_recipes
    ):
        assert diff.max() < 1e-5


def test_deterministic_two_stage_boosting_matches_individual_fits(
    spark, sharing, monkeypatch
):
    gbt = learners.BOOSTED_TREES.pin(maxIter=3, maxDepth=2, featureSubsetStrategy="1.0")
    for diff in compute_probability_diffs(
        spark,
        sharing,
        monkeypatch,
        *recipes.two_stage_recipes(gbt, build_weighting_schemes()["class_only"], 2.0),
    ):
        assert diff.max() < 1e-5
