"""Tests for the shuffle, storage and memory footprint of jobs on large tables."""

import time
from collections.abc import Callable
from dataclasses import replace
from pathlib import Path

import pandas as pd
import pytest
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from bagframe.features import preprocessing
from bagframe.features.feature_sets import PERSON_V1, PERSON_V2
from bagframe.models import learners, recipes
from bagframe.models.validation import Fold, Recipe, cross_validation
from bagframe.operators.counts import class_sizes
from bagframe.operators.encoding import OutOfFoldEncoder, with_frequency_encodings
from bagframe.plans import household_model
from bagframe.plans.encodings import frequency_encode
from bagframe.plans.features import prepare_features_targeted, prepare_features_v2
from tests.helpers import (
    assert_same_rows,
    make_df,
    overridden,
    get_physical_plan,
    read_csv_folder,
    read_input,
    write_inputs,
)


@pytest.fixture
def cramped(spark) -> SparkSession:
    """Return a session configured so that every training table exceeds its memory budget."""
    session = spark.newSession()
    session.conf.set("spark.bagframe.fitRowsPerCore", "1")
    return session


@pytest.fixture
def persisted(spark, monkeypatch) -> list[tuple[DataFrame, StorageLevel]]:
    """Record each persisted DataFrame and its storage level."""
    df_class, calls = type(spark.range(0)), []
    original_persist = df_class.persist

    def spy_persist(df: DataFrame, *level: StorageLevel) -> DataFrame:
        calls.append((df, original_persist(df, *level).storageLevel))
        return df

    monkeypatch.setattr(df_class, "persist", spy_persist)
    return calls


def get_cache_formats(
    persist_calls: list[tuple[DataFrame, StorageLevel]],
) -> list[tuple[str, StorageLevel]]:
    return [(dict(df.dtypes)["features"], level) for df, level in persist_calls]


def test_large_fit_cleans_up_shuffle_files(cramped):
    def list_shuffle_files() -> set[Path]:
        local_dirs = (
            cramped._jvm.org.apache.spark.SparkEnv.get()
            .blockManager()
            .getLocalDiskDirs()
        )
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    df = cramped.range(200).selectExpr("id", "int(id % 5) as fold", "int(id % 3) as y")
    with cross_validation(
        df.withColumn("features", learners.feature_vector(["id"])), "id"
    ) as validation:
        existing_files = list_shuffle_files()
        one_fold = replace(validation, folds=validation.folds[:1])
        one_fold.held_out(recipes.multiclass_recipe(learners.FOREST, recipes.balanced))
        deadline = time.monotonic() + 30
        while list_shuffle_files() - existing_files and time.monotonic() < deadline:
            time.sleep(0.5)
        assert not list_shuffle_files() - existing_files


def measure_max_concurrent_fits(
    monkeypatch, job: Callable[..., DataFrame], *args: object
) -> int:
    """Return the peak number of concurrent fits, using a stub that sleeps so fits can overlap and then aborts the job."""
    active_fits, concurrency_samples = [], []

    def sleep_and_abort(*_: object, **__: object) -> None:
        active_fits.append(None)
        concurrency_samples.append(len(active_fits))
        time.sleep(1)
        active_fits.pop()
        raise InterruptedError

    monkeypatch.setattr(learners.Learner, "fit", sleep_and_abort)
    with pytest.raises(InterruptedError):
        job(*args)
    return max(concurrency_samples)


def assert_only_large_column_is_shuffled(
    spark, encode: Callable[[DataFrame, list[str]], DataFrame]
) -> None:
    column_exprs = {
        "few": "nullif(id % 3, 0)",
        "many": "nullif(id % 401, 0)",
        "some": "string(id % 7)",
    }
    df = spark.range(1_000).selectExpr(
        "id as row_id",
        "int(id % 5) as fold",
        "int(id % 3) as y",
        *(f"{column_exprs[name]} as {name}" for name in column_exprs),
    )
    expected = encode(df, list(column_exprs)).toArrow()
    with overridden(
        spark,
        {
            "spark.bagframe.broadcastBytes": "4000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        encoded_df = encode(df, list(column_exprs))
        assert get_physical_plan(encoded_df).count("SortMergeJoin") == 1
        assert_same_rows(encoded_df, expected)


def test_out_of_fold_encoding_shuffles_only_for_high_cardinality_column(spark):
    assert_only_large_column_is_shuffled(
        spark, lambda df, columns: OutOfFoldEncoder(df, columns).attach(df)
    )


def test_frequency_encoding_shuffles_only_for_high_cardinality_column(spark):
    assert_only_large_column_is_shuffled(
        spark, lambda df, columns: with_frequency_encodings(df, df, columns)
    )


def test_only_large_feature_exports_are_gzipped(spark, sample_dir, tmp_path):
    n_test = len(read_input(sample_dir, "survey_test"))
    with overridden(spark, {"spark.bagframe.plainCsvRows": str(n_test)}):
        train_pdf = (
            prepare_features_v2(spark, sample_dir, str(tmp_path))
            .where("split = 'train'")
            .toPandas()
        )
    assert len(read_csv_folder(tmp_path / "csv" / "test_features")) == n_test
    part_files = (tmp_path / "csv" / "train_features").glob("*.csv.gz")
    exported = pd.concat(
        pd.read_csv(part_file, float_precision="round_trip") for part_file in part_files
    )
    expected = train_pdf[["row_id", "bag_id", *PERSON_V2.features]]
    assert exported.sort_values("row_id", ignore_index=True).equals(
        expected.sort_values("row_id", ignore_index=True)
    )


def test_large_household_refit_persists_to_disk_only(cramped, sample_dir, persisted):
    assert household_model.feature_importance(cramped, sample_dir).count() == 42
    assert get_cache_formats(persisted) == [("array<float>", StorageLevel.DISK_ONLY)]


def assert_node_cache_preserves_scores(
    spark, low_memory_session, monkeypatch, recipe: Recipe
) -> None:
    original_fit = learners.Learner.fit
    models = []
    scored_dfs = []

    def spy_fit(*args, **kwargs):
        models.append(original_fit(*args, **kwargs))
        return models[-1]

    monkeypatch.setattr(learners.Learner, "fit", spy_fit)
    noise_exprs = [f"pmod(xxhash64(id, {seed}), 100)" for seed in range(6)]
    for session in (spark, low_memory_session):
        df = session.range(0, 900, numPartitions=2).selectExpr(
            "id", f"int(({' + '.join(noise_exprs[:3])}) / 100) as y"
        )
        df = df.withColumn("features", learners.feature_vector(noise_exprs[1:]))
        scored_dfs.append(recipe(Fold(0, df, df, class_sizes(df))).drop("features"))
    assert [model.getCacheNodeIds() for model in models] == [True, False]
    assert_same_rows(*scored_dfs)


def test_forest_caches_node_ids_when_memory_allows(spark, cramped, monkeypatch):
    recipe = recipes.multiclass_recipe(learners.FOREST, recipes.balanced)
    assert_node_cache_preserves_scores(spark, cramped, monkeypatch, recipe)


@pytest.mark.parametrize(
    "stage", [recipes.lower_against_rest, recipes.upper_against_middle]
)
def test_both_stages_cache_node_ids_when_memory_allows(
    spark, cramped, monkeypatch, stage
):
    assert_node_cache_preserves_scores(
        spark, cramped, monkeypatch, stage(learners.FOREST, recipes.balanced)
    )


def test_frequency_encoding_does_not_checkpoint_unused_columns(spark, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    unused_value = "x" * 1_000
    persons = [{"interviewer_id": i, "education": unused_value} for i in range(500)]
    existing_files = set(checkpoint_dir.rglob("part-*"))
    with overridden(spark, {"spark.bagframe.broadcastBytes": "2000"}):
        encoded_df = frequency_encode(
            spark, write_inputs(tmp_path, survey_train=persons)
        )
    assert (
        sum(
            file.stat().st_size
            for file in set(checkpoint_dir.rglob("part-*")) - existing_files
        )
        < len(persons) * len(unused_value) / 2
    )
    assert [row.interviewer_id_freq for row in encoded_df.collect()] == [1 / 500] * 500


def test_persons_are_encoded_before_household_join_shuffle(spark, monkeypatch):
    original_checkpoint = preprocessing.checkpoint
    plans = []

    def spy_checkpoint(df: DataFrame) -> DataFrame:
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    persons = [
        {
            "bag_id": n // 2 or None,
            "occupation": "ab"[n % 3 :] or None,
            "label": "upper",
        }
        for n in range(60)
    ]
    expected = preprocessing.training_features(PERSON_V1, make_df(spark, persons))
    monkeypatch.setattr(preprocessing, "checkpoint", spy_checkpoint)
    with overridden(
        spark,
        {
            "spark.bagframe.broadcastBytes": "2000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        assert_same_rows(
            preprocessing.training_features(PERSON_V1, make_df(spark, persons)),
            expected,
        )
    plan_after_join, plan_before_join = plans[-1].split("SortMergeJoin")
    assert (
        "_occupation_key" in plan_before_join and "occupation#" not in plan_after_join
    )


def test_large_split_uses_zstd_parquet_and_gzipped_labels(spark, tmp_path):
    persons = [{"bag_id": i // 2, "label": "middle"} for i in range(20)]
    data_dir = write_inputs(
        tmp_path / "in", survey_train=persons, survey_test=persons[:4]
    )
    output_dir = tmp_path / "out"
    with overridden(spark, {"spark.bagframe.plainCsvRows": "4"}):
        assert prepare_features_targeted(spark, data_dir, str(output_dir)).count() == 24
    assert {
        part_file.parent.name for part_file in output_dir.rglob("part-*.zstd.parquet")
    } == {"train"}
    labels = pd.concat(
        map(pd.read_csv, (output_dir / "csv" / "train_labels").glob("*.csv.gz"))
    )
    assert sorted(labels.itertuples(index=False)) == [(i, i // 2, 1) for i in range(20)]


def assert_refit_waits_for_folds(
    monkeypatch, job: Callable[..., DataFrame], session, input_dir: Path
) -> None:
    events = []

    def sleep_and_abort(*_: object) -> None:
        events.append("started")
        time.sleep(1)
        events.append("ended")
        raise InterruptedError

    monkeypatch.setattr(household_model, "refitted_household_dataset", sleep_and_abort)
    monkeypatch.setattr(preprocessing.Preprocessor, "fit_transform", sleep_and_abort)
    with pytest.raises(InterruptedError):
        job(
            session,
            write_inputs(
                input_dir,
                survey_train=[{"bag_id": n, "label": "lower"} for n in range(500)],
            ),
        )
    assert events[:2] == ["started", "ended"]


def test_training_refits_after_cross_validation_on_large_input(
    cramped, tmp_path, monkeypatch
):
    assert_refit_waits_for_folds(
        monkeypatch, household_model.train_stability_v3, cramped, tmp_path
    )


def test_acceptance_check_refits_after_cross_validation_on_large_input(
    cramped, tmp_path, monkeypatch
):
    assert_refit_waits_for_folds(
        monkeypatch, household_model.acceptance_check, cramped, tmp_path
    )


def test_wide_feature_array_skips_whole_stage_codegen(spark):
    df = spark.range(2).select(
        learners.feature_array([f"id + {offset}" for offset in range(80)]).alias(
            "features"
        )
    )
    assert df.dtypes == [("features", "array<float>")]
    assert [row.features for row in df.collect()] == [
        list(range(80)),
        list(range(1, 81)),
    ]
    assert df._jdf.queryExecution().executedPlan().nodeName() == "Project"
