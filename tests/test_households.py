"""Tests for household statistics on hand-computed examples."""

from pyspark.sql.functions import col

from bagframe.features.feature_sets import HOUSEHOLD_V3
from bagframe.features.households import (
    FREQUENCY_COLUMNS,
    MODE_COLUMNS,
    aggregate_households,
    compute_member_shares,
)
from bagframe.features.members import with_leader_flags, with_percentile_ranks
from bagframe.sources.tables import read_train
from tests.helpers import assert_same_rows, make_df, overridden, get_physical_plan


def compute_household_statistic(
    spark, statistic: str, column: str, *households: list
) -> list:
    """Compute a statistic per household, where each household is a list of its members' values for `column`."""
    persons = [
        {"bag_id": 7 * i + 2, column: value}
        for i, values in enumerate(households)
        for value in values
    ]
    return [
        row[statistic]
        for row in aggregate_households(make_df(spark, persons), [statistic])
        .orderBy("bag_id")
        .collect()
    ]


def test_dependants_per_full_time_worker(spark):
    assert compute_household_statistic(
        spark, "bag_dependency_ratio", "hours_per_week", [40, 35, 34, 0, None], [0] * 4
    ) == [1.5, 4.0]


def test_share_below_household_mean(spark):
    households = (
        [12, 12, 12, 8, 8],
        [16, 8, 8, 8, 8],
        [9, 9, 9],
        [None, None, 1, 2],
        [None],
    )
    assert compute_household_statistic(
        spark, "bag_education_vs_below", "education_num", *households
    ) == [0.4, 0.8, 0, 0.25, 0]


def test_stddev_is_zero_with_fewer_than_two_distinct_values(spark):
    households = [5.0], [None], [0.1] * 7, [1.0, 3.0, 5.0]
    assert compute_household_statistic(
        spark, "bag_capital_gain_std", "capital_gain", *households
    ) == [0, 0, 0, 2]


def test_mode_breaks_ties_by_smallest_value(spark):
    households = ["b", "a", "b", "a"], [None, None, "z"], [None], ["a", ""]
    assert compute_household_statistic(spark, "bag_mode_race", "race", *households) == [
        "a",
        "z",
        None,
        "",
    ]


def test_bag_size_is_first_non_null_value(spark):
    assert compute_household_statistic(
        spark, "bag_size", "bag_size", [None, 5, 9, 2], [None]
    ) == [5, None]


def test_percentile_ranks_use_average_rank_for_ties(spark):
    persons = [
        {"bag_id": 1, "education_num": level} for level in (1, 1, 3, 4, None)
    ] + [{"education_num": 5}]
    ranked = with_percentile_ranks(make_df(spark, persons)).orderBy("row_id").collect()
    assert [row.education_percentile_in_bag for row in ranked] == [
        0.375,
        0.375,
        0.75,
        1.0,
        None,
        None,
    ]


def test_members_tied_at_zero_capital_gain_are_all_primary_earners(spark):
    persons = [{"bag_id": 1, "capital_gain": gain} for gain in (0.0, 0.0, None)] + [
        {"capital_gain": 9.0}
    ]
    flagged = with_leader_flags(make_df(spark, persons)).orderBy("row_id").collect()
    assert [row.is_primary_earner for row in flagged] == [1, 1, 0, 0]


def test_simple_aggregates_use_one_pruned_scan_and_one_shuffle(spark, sample_dir):
    statistics = ["bag_hours_mean", "bag_hours_std", "bag_full_time_ratio"]
    plan = get_physical_plan(
        aggregate_households(read_train(spark, sample_dir), statistics)
    )
    assert plan.count("Exchange") == 1
    assert "ReadSchema: struct<bag_id:bigint,hours_per_week:int>" in plan
    assert "PushedFilters: [IsNotNull(bag_id)]" in plan


def test_aggregation_plans_only_required_scans(spark, sample_dir):
    persons_df = read_train(spark, sample_dir)
    modes_plan = get_physical_plan(aggregate_households(persons_df, list(MODE_COLUMNS)))
    full_plan = get_physical_plan(
        aggregate_households(persons_df, HOUSEHOLD_V3.household_statistics)
    )
    assert (modes_plan.count("FileScan"), modes_plan.count("Join")) == (1, 0)
    assert (full_plan.count("FileScan"), full_plan.count("Join")) == (2, 1)


def test_member_shares_accept_custom_conditions_and_grouping_key(spark):
    persons = [
        {"race": race, "hours_per_week": hours}
        for race in ("a", None)
        for hours in (50, 10, None, 45)
    ]
    shares_df = compute_member_shares(
        make_df(spark, persons), {"overtime": col("hours_per_week") > 40}, key="race"
    )
    assert [row.asDict() for row in shares_df.collect()] == [
        {"race": "a", "overtime": 0.5}
    ]


def test_frequency_table_is_used_only_for_hot_keys(spark, awkward_dir):
    persons_df = read_train(spark, awkward_dir)
    baseline_df = aggregate_households(persons_df, list(FREQUENCY_COLUMNS))
    assert (
        "Generate" not in get_physical_plan(baseline_df)
        and get_physical_plan(baseline_df).count("Exchange") == 1
    )
    for hot_key_threshold in ("1", "4"):
        with overridden(spark, {"spark.bagframe.hotKeyRows": hot_key_threshold}):
            assert_same_rows(
                aggregate_households(persons_df, list(FREQUENCY_COLUMNS)), baseline_df
            )
