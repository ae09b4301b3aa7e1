"""Tests that compare each job's output with its reference SQL query, where one exists."""

import importlib
import importlib.util

import pytest

from bagframe.cli import find_jobs
from tests.helpers import assert_same_rows, run_sql
from tests.runs import Run


def get_reference_sql(job) -> str | None:
    """Return the SQL constant named after the job in its companion SQL module, or None if there is none."""
    sql_module_name = (
        "bagframe.streaming.results_sql"
        if ".streaming." in job.__module__
        else f"{job.__module__}_sql"
    )
    if importlib.util.find_spec(sql_module_name) is None:
        return None
    return getattr(importlib.import_module(sql_module_name), job.__name__.upper(), None)


@pytest.mark.parametrize(
    ("outcome", "sql"),
    [
        pytest.param(Run(job, dataset), get_reference_sql(job), id=f"{name}-{dataset}")
        for dataset in ("sample", "awkward", "empty")
        for name, job in find_jobs().items()
        if get_reference_sql(job)
    ],
    indirect=["outcome"],
)
def test_job_output_matches_reference_sql(outcome, sql):
    assert_same_rows(outcome.table, run_sql(sql, outcome.data_dir))


@pytest.mark.parametrize(
    "other",
    [
        "1 AS a, 0.500001::DOUBLE AS b",
        "1 AS a, NULL::DOUBLE AS b",
        "1.0 AS a, 0.5 AS b",
    ],
)
def test_assert_same_rows_detects_small_differences(spark, sample_dir, other):
    with pytest.raises(AssertionError):
        assert_same_rows(
            spark.sql("SELECT 1 AS a, 0.5D AS b"),
            run_sql(f"SELECT {other}", sample_dir),
        )
