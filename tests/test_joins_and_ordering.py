"""Tests for operators that keep large and skewed tables distributed across partitions."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from bagframe.operators.correlation import pairwise_correlations
from bagframe.operators.counts import value_counts
from bagframe.operators.joins import SALT_COLUMN, HotKeys, LookupTable, join_lookup
from bagframe.operators.limits import fit_limits
from bagframe.operators.ordering import (
    top_k_per_group,
    with_position,
    with_running_totals,
)
from bagframe.operators.quantiles import summary_statistics
from bagframe.settings import BROADCAST_BYTES
from bagframe.sources.tables import create_local_dataframe
from tests.helpers import assert_same_rows, overridden, get_physical_plan


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 1, a third have a null key, and the rest have unique keys."""
    return spark.range(900).selectExpr(
        "id as row_id", "case id % 3 when 0 then 1 when 1 then id + 1 end as key"
    )


@pytest.fixture
def names(spark):
    return spark.range(500).selectExpr("id as key", "string(id) as name")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_join_lookup_matches_plain_join(skewed, names, either_size, how):
    assert_same_rows(
        join_lookup(skewed, names, ["key"], how=how), skewed.join(names, "key", how)
    )


def test_lookup_is_broadcast_only_within_size_threshold(spark, skewed, names):
    lookup = LookupTable.measure(names, ["key"])
    for threshold, is_broadcast in [
        (lookup.n_bytes, True),
        (lookup.n_bytes - 1, False),
    ]:
        with overridden(
            spark,
            {
                BROADCAST_BYTES.key: str(threshold),
                "spark.sql.autoBroadcastJoinThreshold": "-1",
            },
        ):
            assert (
                "SortMergeJoin" not in get_physical_plan(lookup.join(skewed))
            ) == is_broadcast


def test_measured_size_includes_long_strings(spark):
    assert (
        LookupTable.measure(
            spark.range(10).selectExpr("id", "repeat('x', 3000) as text"), ["id"]
        ).n_bytes
        > 30_000
    )


def test_salting_splits_hot_and_null_keys_into_small_groups(skewed, as_if_huge):
    group_counts_df = (
        HotKeys(skewed, ["key"])
        .scatter(skewed, "row_id")
        .groupBy("key", SALT_COLUMN)
        .count()
    )
    assert group_counts_df.agg(F.max("count"), F.sum("count")).first() == (
        pytest.approx(25, abs=20),
        900,
    )


def test_positions_are_consecutive_across_range_partitions(spark, either_size):
    values = random.Random(0).sample(range(10**6), 500)
    indexed_df = with_position(
        create_local_dataframe(spark, zip(values), "value int"), [desc("value")]
    )
    assert [
        row.value for row in sorted(indexed_df.collect(), key=lambda row: row.position)
    ] == sorted(values, reverse=True)
    assert {row.position for row in indexed_df.collect()} == set(range(500))


def test_running_totals_accumulate_across_range_partitions(spark, either_size):
    df = spark.range(300).selectExpr(
        "id", "if(id % 10 = 0, id % 7, 3) as group", "id % 4 as amount"
    )
    expected = df.selectExpr(
        "*",
        "sum(amount) over (partition by group order by id) as amount_through",
        "sum(amount) over (partition by group) as amount_total",
    )
    assert_same_rows(with_running_totals(df, ["group"], ["id"], ["amount"]), expected)


def test_top_k_applies_limit_before_shuffle(skewed):
    after_shuffle, before_shuffle = get_physical_plan(
        top_k_per_group(skewed, ["key"], ["row_id"], 2)
    ).split("Exchange")
    assert "WindowGroupLimit" in before_shuffle and "WindowGroupLimit" in after_shuffle


def test_summary_statistics_match_numpy(spark, either_size):
    rng = np.random.default_rng(0)
    samples = {
        "long_tail": rng.lognormal(5, 3, 501),
        "mostly_zero": rng.choice([0.0, 0.0, 0.0, -2.5, 7.0], 200),
        "far_from_zero": 1e9 + rng.integers(0, 1000, 100).astype(float),
        "two": np.array([1.0, 2.0]),
    }
    df = create_local_dataframe(
        spark,
        [(name, x) for name in samples for x in samples[name]],
        "sample string, x double",
    )
    for row in summary_statistics(
        value_counts(df, ["x"], by=["sample"]), ["sample"]
    ).collect():
        values = samples[row.sample]
        expected = [
            len(values),
            values.mean(),
            values.std(ddof=1),
            *np.percentile(values, [0, 25, 50, 75, 100]),
        ]
        assert list(row[1:]) == pytest.approx(expected, rel=1e-10)


def test_applied_cap_matches_fitted_cap(spark):
    df = create_local_dataframe(
        spark, [(x, None) for x in (1, 2, 3, 4, 100, None)], "x int, empty int"
    )
    limits = fit_limits(df, ["x", "empty"], capped=["x", "empty"])
    assert limits.caps == {"x": pytest.approx(98.08), "empty": None}
    assert limits.medians == {"x": 3.0, "empty": 0.0}
    assert sorted(
        row.x for row in df.select(limits.applied("x")).collect()
    ) == pytest.approx([1, 2, 3, 3, 4, 98.08])


def test_median_is_computed_after_capping(spark):
    limits = fit_limits(
        create_local_dataframe(spark, [(0,), (1000,)], "x int"), ["x"], capped=["x"]
    )
    assert (limits.caps["x"], limits.medians["x"]) == pytest.approx((995, 497.5))


def test_correlation_is_null_for_constant_column(spark):
    df = spark.range(0, 10_001, numPartitions=7).selectExpr(
        "id", "0.1D as constant", "-3 * id as falling"
    )
    actual = {
        row.feature_b: row.r
        for row in pairwise_correlations(
            df, [("id", "constant"), ("id", "falling")]
        ).collect()
    }
    assert actual == {"constant": None, "falling": pytest.approx(-1)}
