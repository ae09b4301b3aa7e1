"""Tests that incrementally updated tables reach the same state regardless of batching, replays or interruptions."""

import os
import shutil
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest

from bagframe.domain import PERSON_KEY
from bagframe.plans import upkeep, upkeep_sql
from bagframe.settings import FILES_PER_BATCH
from bagframe.sources.keyed_table import KeyedTable
from bagframe.streaming import households, monitors, records, results_sql
from tests.helpers import (
    make_arrow_table,
    assert_same_rows,
    make_df,
    timestamp_at_hour,
    overridden,
    run_sql,
    write_inputs,
)


def run_incrementally(spark, job, data_dir: str, table: str, work_dir: Path):
    """Split the table into three files and process them over two runs of the job.

    The first run's last commit is deleted to simulate a crash just before that batch commits.
    The last file to arrive has a modification time years older than the others.
    """
    landing_dir = work_dir / "in" / f"{table}.parquet"
    output_dir = work_dir / "out"
    landing_dir.mkdir(parents=True)
    shutil.copy(f"{data_dir}/survey_train.parquet", landing_dir.parent)
    source_table = pq.read_table(f"{data_dir}/{table}.parquet")
    parts = [
        source_table.take(list(range(start, len(source_table), 3)))
        for start in range(3)
    ]
    with overridden(spark, {FILES_PER_BATCH.key: "1"}):
        pq.write_table(parts[2], landing_dir / "first.parquet")
        pq.write_table(parts[0], landing_dir / "second.parquet")
        job(spark, str(landing_dir.parent), str(output_dir))
        for commit_file in ("1", ".1.crc"):
            (output_dir / "progress" / "commits" / commit_file).unlink()
        pq.write_table(parts[1], landing_dir / "third.parquet")
        os.utime(landing_dir / "third.parquet", (10**9, 10**9))
        return job(spark, str(landing_dir.parent), str(output_dir))


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        pytest.param(
            monitors.stream_daily_profile,
            "survey_feed",
            results_sql.STREAM_DAILY_PROFILE,
            id="days",
        ),
        pytest.param(
            monitors.stream_f1_monitor,
            "holdout_scores",
            results_sql.STREAM_F1_MONITOR,
            id="scores",
        ),
        pytest.param(
            records.stream_member_features,
            "survey_feed",
            results_sql.STREAM_MEMBER_FEATURES,
            id="members",
        ),
        pytest.param(
            households.stream_bag_statistics,
            "survey_feed",
            results_sql.STREAM_BAG_STATISTICS,
            id="bags",
        ),
    ],
)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, awkward_dir, tmp_path, job, table, sql
):
    with overridden(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        assert_same_rows(
            run_incrementally(spark, job, awkward_dir, table, tmp_path),
            run_sql(sql, awkward_dir),
        )
    assert (tmp_path / "out" / "progress" / "state").exists() == (
        job is monitors.stream_f1_monitor
    )


def test_predictions_reflect_corrections_regardless_of_batching(
    spark, awkward_dir, tmp_path
):
    incremental_df = run_incrementally(
        spark, households.stream_bag_predictions, awkward_dir, "survey_feed", tmp_path
    )
    single_run_df = households.stream_bag_predictions(
        spark, awkward_dir, model_dir=str(tmp_path / "out" / "classifier")
    )
    assert_same_rows(incremental_df, single_run_df)
    statistics = run_sql(results_sql.STREAM_BAG_STATISTICS, awkward_dir)
    complete_households = statistics.filter(statistics["is_complete"]).select(
        ["bag_id", "n_members"]
    )
    assert complete_households.num_rows > 0
    assert_same_rows(incremental_df.select("bag_id", "n_members"), complete_households)


def test_late_arriving_record_does_not_overwrite_newer_version(spark, tmp_path):
    def make_message_df(message_id: int, recorded_at, race: str):
        person = {"bag_id": 1, "person_idx": 0, "race": race}
        return make_df(
            spark,
            [{**person, "message_id": message_id, "recorded_at": recorded_at}],
            "survey_feed",
        )

    table = KeyedTable(spark, str(tmp_path), PERSON_KEY)
    table.upsert(
        upkeep.unchanged_persons(
            make_df(
                spark, [{"row_id": 99, "bag_id": 1, "person_idx": 0, "race": "old"}]
            )
        )
    )
    updates = [
        (make_message_df(5, None, "undated"), "undated"),
        (make_message_df(2, timestamp_at_hour(2), "newest"), "newest"),
        (make_message_df(8, timestamp_at_hour(1), "late"), "newest"),
        (make_message_df(9, None, "undated again"), "newest"),
        (make_message_df(3, timestamp_at_hour(2), "tie"), "tie"),
    ]
    for message_df, expected_race in updates:
        upkeep.upsert_messages(table, message_df)
        assert [(row.race, row.change) for row in table.read().collect()] == [
            (expected_race, "updated")
        ]


def test_merge_is_idempotent_across_batch_counts(spark, awkward_dir, tmp_path):
    for n_batches in (1, 2):
        merged_df = upkeep.merge_survey_feed(
            spark, awkward_dir, str(tmp_path), n_batches
        )
        assert_same_rows(merged_df, run_sql(upkeep_sql.MERGE_SURVEY_FEED, awkward_dir))
    null_key_sql = """SELECT 'train' AS source, row_id AS source_id FROM survey_train WHERE bag_id + person_idx IS NULL
                  UNION SELECT 'feed', message_id FROM survey_feed WHERE bag_id + person_idx IS NULL"""
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine")).select(
        "source", "source_id"
    )
    assert_same_rows(quarantined_df, run_sql(null_key_sql, awkward_dir))


def test_rerun_with_fewer_batches_is_visible_to_new_readers(spark, tmp_path):
    person = {"bag_id": 1, "person_idx": 0}
    feed = [
        dict(
            person,
            message_id=n,
            recorded_at=timestamp_at_hour(n),
            received_at=timestamp_at_hour(n),
            race=str(n),
        )
        for n in range(4)
    ]
    data_dir = write_inputs(
        tmp_path / "in", survey_train=[person], survey_feed=feed[:3]
    )

    def write_and_merge(table: str, rows: list[dict], batches: int) -> list[tuple]:
        pq.write_table(make_arrow_table(table, rows), f"{data_dir}/{table}.parquet")
        upkeep.merge_survey_feed(spark, data_dir, str(tmp_path), batches)
        return (
            KeyedTable(spark, str(tmp_path / "persons"), PERSON_KEY)
            .read()
            .select("race", "change")
            .collect()
        )

    assert write_and_merge("survey_feed", feed[:3], batches=3) == [("2", "updated")]
    assert write_and_merge("survey_feed", feed, batches=1) == [("3", "updated")]
    assert write_and_merge("survey_train", [], batches=1) == [("3", "inserted")]


def test_refresh_is_idempotent_and_writes_only_affected_households(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        refreshed_df = upkeep.refresh_bag_statistics(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        refreshed_df, run_sql(upkeep_sql.REFRESH_BAG_STATISTICS, awkward_dir)
    )
    assert set(
        pd.read_parquet(tmp_path / "households" / "version=1" / "changes").change
    ) == {"inserted", "updated"}
