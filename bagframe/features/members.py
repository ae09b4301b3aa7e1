"""Person-level features, derived from the person's own record and from their household context."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, count, rank, when

from bagframe.domain import CAPITAL_COLUMNS
from bagframe.features.households import (
    AGE_SQL,
    FULL_TIME_CONDITION,
    aggregate_households,
    statistic_names,
)
from bagframe.operators.counts import repartition_small_input, value_counts
from bagframe.operators.joins import HotKeys, Join, LookupTable, join_lookup
from bagframe.operators.ordering import with_running_totals
from bagframe.sources.workspace import checkpoint


def _flag_sql(condition: str) -> str:
    """Build SQL for a 0/1 flag. A null condition yields 0."""
    return f"if({condition}, 1, 0)"


def is_flag(formula: str) -> bool:
    return re.fullmatch(r"if\([^,]*, 1, 0\)", formula) is not None


# Features derived from the person's own record. Undefined ratios and logarithms are null.
PERSON_FORMULAS = {
    "age": AGE_SQL,
    "age_squared": f"{AGE_SQL} * {AGE_SQL}",
    "age_x_education": f"{AGE_SQL} * education_num",
    "net_capital_clean": "capital_gain - capital_loss",
    "capital_ratio": "try_divide(capital_gain, capital_loss + 1)",
    "capital_per_hour": "try_divide(capital_gain, hours_per_week + 1D)",
    "has_capital_gain": _flag_sql("capital_gain > 0"),
    "has_capital_loss": _flag_sql("capital_loss > 0"),
    "works_full_time": _flag_sql(FULL_TIME_CONDITION),
    "works_overtime": _flag_sql("hours_per_week > 40"),
    **{f"log_{column}": f"log1p({column})" for column in CAPITAL_COLUMNS},
}

# Hardship indicators designed to separate the lower class from the middle class.
HARDSHIP_FORMULAS = {
    "low_ed_low_hours": _flag_sql("education_num < 9 and hours_per_week < 30"),
    "no_capital_low_ed": _flag_sql(
        "education_num < 9 and zeroifnull(capital_gain) <= 0"
    ),
    "young_low_ed": _flag_sql(f"education_num < 9 and {AGE_SQL} < 30"),
    "hours_per_ed": "try_divide(hours_per_week, education_num + 1D)",
    "negative_net_capital": _flag_sql("capital_gain < capital_loss"),
    "capital_both": _flag_sql("capital_gain > 0 and capital_loss > 0"),
}

# Interactions of education with work class and occupation. These require the target-encoded columns.
INTERACTION_FORMULAS = {
    "education_x_workclass": "education_num * workclass_target_enc",
    "education_x_occupation": "education_num * occupation_target_enc",
}

# Household context features and the household statistics they depend on.
CONTEXT_STATISTICS = {
    **{
        name: name
        for name in statistic_names(
            ("education", "hours", "capital_gain"), ("mean", "std")
        )
    },
    "bag_capital_gain_max": "bag_capital_gain_max",
    "bag_full_time_ratio": "bag_full_time_ratio",
    "bag_member_count": "bag_size",
}
CONTEXT_FORMULAS = {
    "education_vs_bag": "education_num - bag_education_mean",
    "education_vs_bag_max": "education_num - bag_education_mean - bag_education_std",
    "capital_vs_bag": "capital_gain - bag_capital_gain_mean",
    "is_primary_earner": _flag_sql("capital_gain = bag_capital_gain_max"),
    "capital_dominance": "try_divide(bag_capital_gain_max, bag_capital_gain_mean + 1)",
    "capital_cv": "try_divide(bag_capital_gain_std, bag_capital_gain_mean + 1)",
    "capital_per_capita": "try_divide(bag_capital_gain_mean, bag_member_count)",
    "hours_inequality": "try_divide(bag_hours_std, bag_hours_mean + 1)",
    "dependency_ratio": "try_divide(bag_member_count, bag_full_time_ratio * bag_member_count + 1)",
}

# Percentile rank columns, mapped to the expressions they rank.
PERCENTILE_RANK_EXPRESSIONS = {
    "education_percentile_in_bag": "double(education_num)",
    "capital_percentile_in_bag": "capital_gain",
    "age_percentile_in_bag": AGE_SQL,
}


def with_person_features(persons: DataFrame, *names: str) -> DataFrame:
    return persons.selectExpr(
        "*", *(f"{PERSON_FORMULAS[name]} as {name}" for name in names)
    )


def build_household_join(
    persons: DataFrame, statistics: Sequence[str] | Mapping[str, str]
) -> Join:
    """Build a join that adds household statistics to ``persons``. It can be applied after their columns change."""
    return LookupTable.measure(
        aggregate_households(persons, statistics), ["bag_id"]
    ).join_for(persons)


def with_household_statistics(
    persons: DataFrame, statistics: Sequence[str] | Mapping[str, str]
) -> DataFrame:
    """Join household statistics onto each person. They are null for persons without a household."""
    return (
        build_household_join(persons, statistics)(repartition_small_input(persons))
        if statistics
        else persons
    )


def with_leader_flags(persons: DataFrame) -> DataFrame:
    """Flag persons with their household's maximum education or capital gain, and add deviations from its means."""
    households = aggregate_households(
        persons,
        [
            "bag_education_max",
            "bag_education_mean",
            "bag_capital_gain_max",
            "bag_capital_gain_mean",
        ],
    )
    members = persons.select("row_id", "bag_id", "education_num", "capital_gain")
    context_features = ("is_primary_earner", "education_vs_bag", "capital_vs_bag")
    return join_lookup(members, households, ["bag_id"]).selectExpr(
        "row_id",
        "bag_id",
        f"{_flag_sql('education_num = bag_education_max')} as is_most_educated",
        *(f"{CONTEXT_FORMULAS[name]} as {name}" for name in context_features),
    )


def with_percentile_ranks(persons: DataFrame) -> DataFrame:
    """Compute within-household percentile ranks as rank / non-null count. Ties get their average rank.

    Regular households are ranked with window functions that share one shuffle. Households too large for a single
    task (hot keys) are ranked from their frequency tables.
    """
    values_df = persons.selectExpr(
        "row_id",
        "bag_id",
        *(
            f"if(bag_id is null, null, {expr}) as {name}"
            for name, expr in PERCENTILE_RANK_EXPRESSIONS.items()
        ),
    )
    members = values_df.filter("bag_id is not null")
    null_key_df = values_df.filter("bag_id is null")
    hot_keys = HotKeys(members, ["bag_id"])
    if not hot_keys.any():
        return _rank_by_window(members).unionByName(null_key_df)
    regular_df, skewed_df = hot_keys.separate(members)
    return (
        _rank_by_window(regular_df)
        .unionByName(_rank_by_counts(skewed_df))
        .unionByName(null_key_df)
    )


def _rank_by_window(members: DataFrame) -> DataFrame:
    percentiles = {}
    for name in PERCENTILE_RANK_EXPRESSIONS:
        rank_window = Window.partitionBy("bag_id").orderBy(asc_nulls_last(name))
        full_window = rank_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        mean_rank = (rank().over(rank_window) + count(name).over(rank_window)) / 2
        percentiles[name] = when(
            col(name).isNotNull(), mean_rank / count(name).over(full_window)
        )
    return members.withColumns(percentiles)


def _rank_by_counts(members: DataFrame) -> DataFrame:
    counts = value_counts(
        members, list(PERCENTILE_RANK_EXPRESSIONS), by=["bag_id"]
    ).filter("value is not null")
    cumulative_counts = checkpoint(
        with_running_totals(
            checkpoint(counts), ["bag_id", "feature"], ["value"], ["n_rows"]
        )
    )
    for name in PERCENTILE_RANK_EXPRESSIONS:
        percentiles = cumulative_counts.filter(col("feature") == name).selectExpr(
            "bag_id",
            f"value as {name}",
            "(n_rows_through - (n_rows - 1) / 2) / n_rows_total as percentile",
        )
        members = (
            join_lookup(members, percentiles, ["bag_id", name])
            .drop(name)
            .withColumnRenamed("percentile", name)
        )
    return members
