"""Tests for the model jobs: held-out accuracy, output structure and absence of label leakage."""

import os
import shutil
from dataclasses import replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow.csv
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, expr, lit

from bagframe.domain import CLASSES
from bagframe.features.feature_sets import HOUSEHOLD_V3, TARGETED_FEATURES
from bagframe.models import learners, recipes
from bagframe.models.validation import cross_validation
from bagframe.plans import household_model
from bagframe.plans.common_sql import LATEST_MESSAGES, LABEL_INDEX
from bagframe.plans.folds import group_folds
from bagframe.streaming.households import stream_bag_predictions
from tests.helpers import (
    get_household_labels,
    macro_f1,
    read_csv_folder,
    read_input,
    run_sql,
    write_inputs,
)
from tests.runs import runs

# A majority-class baseline scores about 0.2, and random guessing about 0.33.
MIN_MACRO_F1 = 0.5


@pytest.fixture(scope="module")
def persons(sample_dir) -> list[dict]:
    return read_input(sample_dir, "survey_train")


@pytest.fixture(scope="module")
def person_classes(persons) -> dict[int, int]:
    valid_persons = [
        person
        for person in persons
        if person["bag_id"] is not None and person["label"] in CLASSES
    ]
    return {
        person["row_id"]: CLASSES.index(person["label"]) for person in valid_persons
    }


def assert_valid_holdout_predictions(
    scored: pd.DataFrame,
    key: str,
    labels: dict[int, int],
    prediction_col: str = "y_pred",
) -> None:
    assert (
        len(scored) == len(labels) and dict(zip(scored[key], scored.y_true)) == labels
    )
    assert (
        set(scored.fold) == set(range(5))
        and scored.groupby("bag_id").fold.nunique().max() == 1
    )
    assert np.ptp(scored.fold.value_counts()) <= scored.bag_id.value_counts().max()
    assert macro_f1(scored.y_true, scored[prediction_col]) > MIN_MACRO_F1


def assert_valid_probabilities(
    scored: pd.DataFrame, prediction_col: str = "y_pred"
) -> None:
    probabilities = scored[["p0", "p1", "p2"]].to_numpy()
    assert probabilities.min() >= 0 and np.allclose(probabilities.sum(axis=1), 1)
    assert (probabilities.argmax(axis=1) == scored[prediction_col]).all()


def assert_valid_comparison_report(
    report: pd.DataFrame, labels: dict[int, int]
) -> None:
    for row in report.itertuples():
        cell_indices = np.repeat(np.arange(9), row.confusion)
        assert (
            list(row.class_rows)
            == np.bincount(list(labels.values())).tolist()
            == np.bincount(cell_indices // 3).tolist()
        )
        assert row.macro_f1 == pytest.approx(
            macro_f1(cell_indices // 3, cell_indices % 3)
        )
    assert (
        report.macro_f1[report.is_best].tolist() == [report.macro_f1.max()]
        and report.macro_f1.max() > MIN_MACRO_F1
    )


def count_lower_class_predictions(report: pd.DataFrame) -> pd.Series:
    return report.confusion.map(lambda confusion_counts: sum(confusion_counts[::3]))


@runs(household_model.feature_importance)
def test_household_feature_importance(outcome):
    ranking = outcome.rows.set_index("feature")
    assert sorted(
        ranking.index
    ) == HOUSEHOLD_V3.features and ranking.importance.sum() == pytest.approx(1)
    assert ranking.sort_values("importance_rank").importance.is_monotonic_decreasing
    assert (
        ranking.in_top15.sum(),
        ranking.is_targeted.sum(),
        ranking.pct_of_max.max(),
    ) == (15, 6, pytest.approx(100))
    assert (
        ranking.importance_rank["bag_education_mean"]
        < ranking.importance_rank["bag_duration_mean"]
    )


@pytest.mark.parametrize("model", ["forest", "boostedTrees"])
def test_held_out_probabilities_have_no_label_leakage(
    spark, sample_dir, persons, tmp_path, model
):
    train = partial(household_model.train_stability_v3, spark, model=model)
    scored = train(sample_dir, str(tmp_path / "first")).toPandas()
    assert_valid_holdout_predictions(scored, "bag_id", get_household_labels(persons))
    assert_valid_probabilities(scored)
    assert len(read_csv_folder(tmp_path / "first" / "held_out_predictions")) == len(
        scored
    )
    results = pd.read_parquet(tmp_path / "first" / "results")
    assert results.macro_gain.item() == pytest.approx(
        macro_f1(scored.y_true, scored.y_pred) - 0.710
    )

    held_out_ids = set(scored.bag_id[scored.fold == 3])
    relabelled = [
        {**person, "label": "upper"} if person["bag_id"] in held_out_ids else person
        for person in persons
    ]
    data_dir = write_inputs(tmp_path / "relabelled", survey_train=relabelled)
    rescored_df = train(data_dir, features_dir=str(tmp_path / "first" / "features"))
    merged = scored.merge(rescored_df.toPandas(), on=["bag_id", "fold"])
    assert (merged.p0_x == merged.p0_y).groupby(merged.fold).all().tolist() == [
        False,
        False,
        False,
        True,
        False,
    ]


@runs(household_model.acceptance_check)
def test_acceptance_check(outcome, persons):
    criteria = outcome.rows.set_index("criterion")
    assert (
        criteria.threshold.tolist() == [0.72, 0.6, 0.02, 3, 0]
        and criteria.observed["macro_f1"] > MIN_MACRO_F1
    )
    assert set(criteria.ready) == {criteria.passed.all()} and set(criteria.n_bags) == {
        len(get_household_labels(persons))
    }


def test_acceptance_criteria_at_boundary_values():
    other_features = [(f"other {i}", 0.01) for i in range(27)]
    ranking = [
        *other_features,
        *((name, 0.01) for name in TARGETED_FEATURES[:5]),
        (TARGETED_FEATURES[5], 0.0),
    ]
    criteria = household_model.evaluate_acceptance_criteria(0.72, 0.601, 0.02, ranking)
    assert [criterion.observed for criterion in criteria] == [0.72, 0.601, 0.02, 3, 1]
    assert [criterion.passed for criterion in criteria] == [
        False,
        True,
        True,
        True,
        False,
    ]


@runs(household_model.prune_unstable_features)
def test_pruning_stops_when_stable_or_candidates_are_exhausted(outcome):
    rounds = outcome.rows.sort_values("round_no")
    assert rounds.n_features.tolist() == list(range(42, 42 - len(rounds), -1))
    assert np.allclose(rounds.std_macro_f1, rounds.fold_macro_f1.map(np.std))
    *dropped, last = rounds.dropped_next
    assert (
        last is None
        and len(set(dropped)) == len(dropped)
        and set(dropped) <= set(TARGETED_FEATURES)
    )
    assert not rounds.is_stable[:-1].any() and (
        rounds.is_stable.iloc[-1] or len(rounds) == 7
    )


def test_streaming_predictions_exceed_min_macro_f1(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    ground_truth = run_sql(
        f"SELECT bag_id, mode({LABEL_INDEX}) AS y FROM ({LATEST_MESSAGES}) GROUP BY bag_id",
        data_dir,
    ).to_pandas()
    scored = (
        stream_bag_predictions(spark, data_dir).toPandas().merge(ground_truth.dropna())
    )
    assert_valid_probabilities(scored)
    assert len(scored) > 200 and macro_f1(scored.y, scored.y_pred) > MIN_MACRO_F1


def make_households_df(spark, n_households: int, label_expr: str):
    df = spark.range(n_households).selectExpr(
        "id as bag_id", "int(id % 5) as fold", f"int({label_expr}) as y"
    )
    return df.withColumn("features", learners.feature_vector(["bag_id % 2"]))


def test_probabilities_are_independent_of_parallelism_and_input_partitioning(
    spark, monkeypatch
):
    noise_exprs = [f"pmod(xxhash64(id, {seed}), 1000)" for seed in range(6)]
    probabilities = []
    for cores in (2, 64):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        df = spark.range(0, 70_000, numPartitions=cores % 7).select(
            "id",
            expr("int(id % 5) as fold"),
            expr(
                f"int(({noise_exprs[0]} + {noise_exprs[1]} + {noise_exprs[2]}) / 1000) as y"
            ),
            learners.feature_vector(noise_exprs[1:]).alias("features"),
        )
        with cross_validation(df, "id") as validation:
            assert validation.rows.rdd.getNumPartitions() > 1
            tree_recipes = [
                recipes.multiclass_recipe(learner, recipes.balanced)
                for learner in (learners.FOREST, learners.BOOSTED_TREES)
            ]
            scored_dfs = replace(validation, folds=validation.folds[:1]).held_out(
                *tree_recipes
            )
        probabilities.append(
            np.concatenate(
                [scored_df.orderBy("id").toPandas().p0 for scored_df in scored_dfs]
            )
        )
    assert np.allclose(*probabilities, rtol=0, atol=1e-9)


def test_class_missing_from_training_gets_zero_probability(spark):
    with cross_validation(
        make_households_df(spark, 200, "id % 2"), "bag_id"
    ) as validation:
        (scored_df,) = validation.held_out(
            recipes.multiclass_recipe(learners.FOREST, recipes.balanced)
        )
    assert scored_df.agg(F.max("p2"), bool_and(expr("y_true = y_pred"))).first() == (
        0.0,
        True,
    )
    assert not validation.rows.is_cached


def test_session_config_overrides_default_but_not_pinned_params(spark):
    session = spark.newSession()
    session.conf.set("spark.bagframe.model.forest", '{"numTrees": 3, "maxDepth": 9}')
    model = learners.FOREST.pin(maxDepth=2).fit(
        make_households_df(session, 50, "id % 2"), lit(1.0)
    )
    assert (len(model.trees), model.getMaxDepth()) == (3, 2)


def test_cross_validation_rejects_too_few_households(spark):
    with pytest.raises(ValueError, match="at least 5"), cross_validation(
        make_households_df(spark, 4, "0"), "bag_id"
    ):
        pass
