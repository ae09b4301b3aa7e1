"""Check that the approximate reports stay within their documented error bounds."""

import os

import numpy as np
import pandas as pd
import pytest

from bagframe.plans.encodings import approx_clip_limits
from bagframe.plans.profile import approx_column_profile
from tests.helpers import write_inputs


@pytest.fixture(params=["many_rows", "awkward", "empty"])
def data_dir(request, awkward_dir, tmp_path) -> str:
    if request.param == "empty":
        return write_inputs(tmp_path)
    return (
        awkward_dir
        if request.param == "awkward"
        else os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    )


def test_quantile_estimates_are_within_rank_error_bound(spark, data_dir):
    persons = pd.read_parquet(f"{data_dir}/survey_train.parquet")
    persons["capital_ratio"] = persons.capital_gain / (
        persons.capital_loss + 1
    ).replace(0, np.nan)
    persons["capital_per_hour"] = persons.capital_gain / (
        persons.hours_per_week + 1
    ).replace(0, np.nan)
    estimates = approx_clip_limits(spark, data_dir).collect()
    assert len({(row.feature, row.per_mille) for row in estimates}) == 8 * 5
    for row in estimates:
        values = persons[row.feature].dropna()
        q = row.per_mille / 1000
        assert row.n == len(values)
        if values.empty:
            assert row.estimate is None
        else:
            assert (values < row.estimate).sum() <= (q + 0.0005) * row.n + 1
            assert (values <= row.estimate).sum() >= (q - 0.0005) * row.n - 1


def test_column_sketches_are_within_error_bounds(spark, data_dir):
    persons = pd.read_parquet(f"{data_dir}/survey_train.parquet").drop(columns="row_id")
    profile = approx_column_profile(spark, data_dir).collect()
    assert sorted(row.column_name for row in profile) == sorted(persons.columns)
    for row in profile:
        counts = persons[row.column_name].value_counts()
        assert (row.n_values, row.n_nulls) == (
            counts.sum(),
            len(persons) - counts.sum(),
        )
        assert row.approx_distinct == pytest.approx(len(counts), rel=0.05, abs=2)
        assert row.approx_top_share == (
            pytest.approx(counts.max() / counts.sum(), abs=0.01)
            if len(counts)
            else None
        )
        assert row.is_constant == (len(counts) == 1)
        assert row.is_near_constant == (len(counts) > 1 and row.approx_top_share > 0.95)
