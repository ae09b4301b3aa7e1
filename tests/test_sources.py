"""Tests for input readers, the checkpoint directory, keyed tables and the CLI."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pandas as pd
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException

from bagframe import cli
from bagframe.concurrency import run_concurrently
from bagframe.plans.encodings import target_encoding_table
from bagframe.plans.ingest import export_without_noise
from bagframe.plans.profile import (
    HOUSEHOLD_REPORTS,
    PERSON_REPORTS,
    class_balance,
    profile_survey,
)
from bagframe.sources.keyed_table import KeyedTable
from bagframe.sources.sinks import write_csv
from bagframe.sources.tables import read_table, read_train, create_local_dataframe
from bagframe.sources.workspace import (
    SHUFFLE_CLEANUP_CONFIG_KEY,
    Scratch,
    resolve_output_dir,
    get_checkpoint_dir,
)
from bagframe.streaming.monitors import stream_f1_monitor
from bagframe.streaming.results_sql import STREAM_F1_MONITOR
from tests.helpers import assert_same_rows, make_df, run_sql


def test_csv_round_trip(spark, awkward_dir, tmp_path):
    persons = read_train(spark, awkward_dir).union(
        make_df(spark, [{"row_id": -1, "occupation": 'a\n"b"', "race": ""}])
    )
    write_csv(persons.repartition(3), str(tmp_path), "survey_train.csv")
    assert_same_rows(read_train(spark, str(tmp_path)), persons)
    assert (
        read_train(spark, str(tmp_path)).inputFiles()
        == read_train(spark, str(tmp_path)).inputFiles()
    )


def test_downstream_jobs_give_same_results_on_export_and_original(
    spark, awkward_dir, tmp_path
):
    export_without_noise(spark, awkward_dir, str(tmp_path))
    for job in (class_balance, target_encoding_table):
        assert_same_rows(
            job(spark, str(tmp_path / "without_noise")), job(spark, awkward_dir)
        )


def test_csv_columns_are_matched_by_name_and_rows_numbered_in_order(spark, tmp_path):
    (tmp_path / "survey_train.csv").write_text(
        'label,remark,bag_id\nupper,x,9\nlower,y,""\n'
    )
    persons = read_train(spark, str(tmp_path)).orderBy("row_id")
    assert persons.select("bag_id", "label", "currency_code").collect() == [
        (9, "upper", None),
        (None, "lower", None),
    ]
    assert "race" not in persons.columns
    source_df = read_table(spark, str(tmp_path), "survey_train", delivered_only=True)
    assert source_df.columns == ["row_id", "bag_id", "label"]


@pytest.mark.parametrize("record", ["nine,upper", "9,upper,extra"])
def test_malformed_csv_raises_instead_of_dropping_values(spark, tmp_path, record):
    (tmp_path / "survey_train.csv").write_text(f"bag_id,label\n{record}\n")
    with pytest.raises(
        (Py4JJavaError, SparkRuntimeException), match="MALFORMED_RECORD"
    ):
        read_train(spark, str(tmp_path))


def test_streaming_job_reads_csv_input(spark, awkward_dir, tmp_path):
    write_csv(
        read_table(spark, awkward_dir, "holdout_scores"),
        str(tmp_path),
        "holdout_scores.csv",
    )
    assert_same_rows(
        stream_f1_monitor(spark, str(tmp_path)), run_sql(STREAM_F1_MONITOR, awkward_dir)
    )


def test_scratch_deletes_temp_tables_and_preserves_retained_results(spark):
    with Scratch(spark) as scratch:
        temp_df = scratch.store(spark.range(3))
        scratch_dir = Path(urlparse(temp_df.inputFiles()[0]).path).parent.parent
        retained_df = scratch.keep(temp_df.distinct())
    assert (
        not scratch_dir.exists()
        and scratch_dir.parent.exists()
        and retained_df.count() == 3
    )
    assert spark.conf.get(SHUFFLE_CLEANUP_CONFIG_KEY) == "false"


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="survey_train"):
        read_train(spark, str(tmp_path))


def test_default_output_dirs_are_unique_and_under_checkpoint_dir(spark):
    first, second = (resolve_output_dir(spark, None, "job") for _ in range(2))
    assert first != second and first.startswith(spark.conf.get("spark.checkpoint.dir"))


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_master_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(size).count for size in (5, 1, 3)]) == [
        5,
        1,
        3,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])


def test_keyed_table_upserts_idempotently_and_ignores_uncommitted_writes(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), ["key"], most_amendments=2)
    batches = [{1: "a", 2: "a"}, {2: "b", 3: "b"}, {2: "c"}, {1: "d"}, {}, {4: "e"}]
    expected_states = [{}]
    for version, batch in enumerate(batches):
        for _ in range(2):
            table.upsert(
                create_local_dataframe(spark, batch.items(), "key int, value string"),
                version,
            )
        expected_states.append(expected_states[-1] | batch)
        assert sorted(table.read().collect()) == sorted(expected_states[-1].items())
    assert table.superseded() == [f"{tmp_path}/version={version}" for version in (1, 2)]
    (tmp_path / "version=5" / "_SUCCESS").unlink()
    assert dict(table.read().collect()) == expected_states[-2]
    assert all("version=3" in path for path in table.read().inputFiles())
    with pytest.raises(FileNotFoundError, match="version=5"):
        table.read(through=5)


def test_single_household_batch_reads_and_rewrites_only_its_partition(
    spark, as_if_huge, tmp_path
):
    table = KeyedTable(
        spark, str(tmp_path), ["bag_id"], ranged_by="bag_id", most_amendments=1
    )
    table.upsert(spark.range(256).selectExpr("id as bag_id", "0 as value"))
    for value in (1, 2):
        batch_df = create_local_dataframe(
            spark, [(130, value)], "bag_id bigint, value int"
        )
        existing_df = table.read_matching(batch_df.select("bag_id"))
        assert existing_df.collect() == [(130, value - 1)] and all(
            "/part=2/" in path for path in existing_df.inputFiles()
        )
        table.upsert(batch_df)
    assert {path.name for path in tmp_path.glob("version=[12]/*/part=*")} == {"part=2"}
    assert len(pd.read_parquet(tmp_path / "version=2" / "compacted")) == 64
    assert dict(table.read().collect()) == dict.fromkeys(range(256), 0) | {130: 2}


def test_profile_skips_reports_on_missing_columns_and_is_idempotent(spark, tmp_path):
    header = "bag_id,person_idx,bag_size"
    (tmp_path / "survey_train.csv").write_text(
        f"{header},label\n1,0,2,lower\n1,1,2,upper\n2,0,3,upper\n"
    )
    (tmp_path / "survey_test.csv").write_text(f"{header}\n5,0,1\n")
    for _ in range(2):
        (summary,) = profile_survey(
            spark, str(tmp_path), str(tmp_path / "out")
        ).collect()
    assert (summary.train_rows, summary.bag_sizes, summary.mixed_label_bags) == (
        3,
        [2, 3],
        1,
    )
    assert summary.interviewers is None
    unconditional_reports = {
        name for name, report in PERSON_REPORTS.items() if not report.needs
    }
    written_reports = {path.name for path in (tmp_path / "out").iterdir()}
    assert written_reports == {
        *unconditional_reports,
        *HOUSEHOLD_REPORTS,
        "bag_audit",
        "null_report",
        "summary",
    }
    assert len(pd.read_parquet(tmp_path / "out" / "bag_audit")) == 2


def test_cli_writes_job_result_or_delegates_writing_to_job(spark, sample_dir, tmp_path):
    cli.main(["education_tier_by_class", sample_dir, str(tmp_path)])
    assert len(pd.read_parquet(tmp_path / "education_tier_by_class")) == 3
    cli.main(["merge_survey_feed", sample_dir, str(tmp_path), "--batches", "1"])
    assert sorted(path.name for path in (tmp_path / "persons").iterdir()) == [
        "version=0",
        "version=1",
    ]
