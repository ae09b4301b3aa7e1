"""Tests for feature sets, preprocessor persistence and feature job outputs."""

import math
import shutil
from dataclasses import replace

import pandas as pd
import pyarrow.parquet as pq
import pytest

from bagframe.features.feature_sets import (
    HOUSEHOLD_V3,
    PERSON_TARGETED,
    PERSON_V1,
    PERSON_V2,
)
from bagframe.features.preprocessing import Preprocessor
from bagframe.operators.encoding import CategoryMap, category_counts
from bagframe.operators.limits import ClipImputeParams
from bagframe.plans.features import (
    encode_categories,
    mutual_information_ranking,
    prepare_features_v2,
    prepare_features_v3,
)
from bagframe.plans.features_sql import PREPARE_FEATURES_V3
from bagframe.settings import BROADCAST_BYTES
from bagframe.sources.tables import read_test, read_train
from bagframe.sources.workspace import checkpoint
from tests.helpers import (
    assert_same_rows,
    make_df,
    overridden,
    get_physical_plan,
    run_sql,
    write_inputs,
)


@pytest.fixture(scope="module")
def preprocessor(spark, awkward_dir) -> Preprocessor:
    return Preprocessor.fit(PERSON_V1, read_train(spark, awkward_dir))


@pytest.mark.parametrize(
    ("feature_set", "size"),
    [(PERSON_V1, 54), (PERSON_V2, 80), (PERSON_TARGETED, 60), (HOUSEHOLD_V3, 42)],
)
def test_feature_sets_exclude_identifiers_and_noise_columns(feature_set, size):
    assert len(feature_set.features) == size
    assert not {"row_id", "bag_id", "label", *feature_set.dropped} & set(
        feature_set.features
    )


def test_loaded_preprocessor_matches_fitted_preprocessor(
    spark, awkward_dir, preprocessor, tmp_path
):
    preprocessor.save(str(tmp_path))
    test_df = read_test(spark, awkward_dir)
    assert_same_rows(
        Preprocessor.load(spark, str(tmp_path)).transform(test_df),
        preprocessor.transform(test_df),
    )


def test_unseen_categories_and_empty_records_get_defaults(spark, preprocessor):
    for row in preprocessor.transform(
        make_df(spark, [{"sex": "never seen", "race": "never seen"}, {}])
    ).collect():
        assert (row.sex, row.race_target_enc) == (-1, preprocessor.global_mean)
        assert row.age == preprocessor.limits.medians["age"]


def test_load_falls_back_to_previous_version_after_interrupted_save(
    spark, preprocessor, tmp_path
):
    with pytest.raises(FileNotFoundError):
        Preprocessor.load(spark, str(tmp_path))
    preprocessor.save(str(tmp_path))
    ignored_files = shutil.ignore_patterns("_SUCCESS", "part-00000*")
    shutil.copytree(
        tmp_path / "version=1", tmp_path / "version=2", ignore=ignored_files
    )
    assert Preprocessor.load(spark, str(tmp_path)).limits == preprocessor.limits
    refitted = replace(
        preprocessor, limits=ClipImputeParams({"age": 1.0}, {"age": 0.5})
    )
    refitted.save(str(tmp_path))
    assert Preprocessor.load(spark, str(tmp_path)).limits == refitted.limits


def test_load_rejects_mismatched_feature_set(spark, preprocessor, tmp_path):
    replace(preprocessor, feature_set=replace(PERSON_V1, unchanged=())).save(
        str(tmp_path)
    )
    with pytest.raises(ValueError, match="year_of_birth"):
        Preprocessor.load(spark, str(tmp_path))


def test_transform_rejects_missing_required_column(spark, preprocessor):
    with pytest.raises(ValueError, match="occupation"):
        preprocessor.transform(make_df(spark, [{}]).drop("occupation", "currency_code"))


def copy_inputs_without_column(
    data_dir: str, target_dir, table: str, column: str
) -> str:
    shutil.copytree(data_dir, target_dir, dirs_exist_ok=True)
    pq.write_table(
        pq.read_table(f"{data_dir}/{table}.parquet").drop_columns(column),
        target_dir / f"{table}.parquet",
    )
    return str(target_dir)


@pytest.mark.parametrize(
    ("job", "table"),
    [(prepare_features_v2, "survey_test"), (prepare_features_v3, "survey_train")],
)
def test_job_error_names_missing_input_column(spark, awkward_dir, tmp_path, job, table):
    with pytest.raises(ValueError, match="education_num"):
        job(
            spark,
            copy_inputs_without_column(awkward_dir, tmp_path, table, "education_num"),
        )


def test_noise_column_is_optional(spark, awkward_dir, tmp_path):
    features_df = prepare_features_v3(
        spark,
        copy_inputs_without_column(
            awkward_dir, tmp_path, "survey_train", "currency_code"
        ),
    )
    assert_same_rows(features_df, run_sql(PREPARE_FEATURES_V3, awkward_dir))


def test_encode_categories_does_not_impute_nulls(spark, tmp_path):
    tiers = ["Primary", "Secondary", "Secondary", "Higher", "HIGHER", None]
    train = [
        {"education_tier": tier, "label": "upper", "race": "a", "sex": "f"}
        for tier in tiers
    ]
    train += [{"label": "lower"}] * 2
    encoded = (
        encode_categories(spark, write_inputs(tmp_path, survey_train=train))
        .orderBy("row_id")
        .collect()
    )
    assert [row.education_tier for row in encoded] == [
        0,
        1,
        1,
        2,
        None,
        None,
        None,
        None,
    ]
    assert [(row.sex, row.race_target_enc) for row in encoded[5:7]] == [
        (0, (6 * 2 + 10 * 1.5) / 16),
        (-1, 1.5),
    ]


def test_large_category_map_join_shuffles_only_rare_categories(spark):
    df = spark.range(1000).selectExpr(
        "id as row_id", "if(id < 900, 'common', string(id)) as job"
    )
    category_map = CategoryMap.measure(
        checkpoint(category_counts(df, ["job"]).selectExpr("*", "n_rows as value"))
    )
    with overridden(
        spark,
        {BROADCAST_BYTES.key: "500", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        joined_df = category_map.attach(df, {"job": "found"})
        frequent_branch, rare_branch = get_physical_plan(joined_df).split(
            "SortMergeJoin"
        )
        assert dict(joined_df.groupBy("found").count().collect()) == {900: 900, 1: 100}
    assert (
        "Range" in frequent_branch
        and "hashpartitioning" not in frequent_branch
        and "Range" not in rare_branch
    )


def test_only_selected_features_are_written(spark, sample_dir, tmp_path):
    ranking = mutual_information_ranking(spark, sample_dir, str(tmp_path)).collect()
    selected = {row.feature for row in ranking if row.selected}
    assert len(selected) == 60 and set(pd.read_parquet(tmp_path / "train")) == {
        "row_id",
        "bag_id",
        "y",
        *selected,
    }
