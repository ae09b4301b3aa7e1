"""Household-level statistics, computed only from each household's own members.

Numeric statistics use partial aggregation, so even a household with millions of rows is reduced before the shuffle.
Modes and distinct counts are computed from a collected array of members, or from a frequency table for households
that are too large to collect (hot keys).
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, count_if, struct

from bagframe.domain import (
    DEGREE_EDUCATION_NUM,
    LOW_CARDINALITY_COLUMNS,
    FULL_TIME_HOURS,
    INTERVIEW_YEAR,
    HIGH_CARDINALITY_COLUMNS,
)
from bagframe.operators.counts import value_counts
from bagframe.operators.joins import HotKeys
from bagframe.operators.packed_texts import PackedTexts
from bagframe.settings import PLAIN_TEXT_ROWS

AGE_SQL = f"({INTERVIEW_YEAR}D - year_of_birth)"
FULL_TIME_CONDITION = f"hours_per_week >= {FULL_TIME_HOURS}"

# Every combination of measure and aggregate is available as ``bag_<measure>_<aggregate>``.
MEASURES = {
    "education": "double(education_num)",
    "age": AGE_SQL,
    "birth_year": "double(year_of_birth)",
    "hours": "double(hours_per_week)",
    "capital_gain": "capital_gain",
    "capital_loss": "capital_loss",
    "net_capital": "net_capital_asset",
    "duration": "double(survey_duration_mins)",
}
CAPITAL_MEASURES = ("capital_gain", "capital_loss", "net_capital")
AGGREGATE_TEMPLATES = {
    "mean": "avg({0})",
    "max": "max({0})",
    "range": "max({0}) - min({0})",
    "std": "if(min({0}) < max({0}), stddev_samp({0}), 0D)",
}

# ``bag_<group>_ratio`` is the fraction of all members that match the group's condition. Nulls do not match.
MEMBER_CONDITIONS = {
    "high_ed": f"education_num >= {DEGREE_EDUCATION_NUM}",
    "low_ed": "education_num <= 9",
    "full_time": FULL_TIME_CONDITION,
    "unemployed": "hours_per_week = 0",
    "young": f"{AGE_SQL} < 30",
    "senior": f"{AGE_SQL} > 55",
    "zero_capital": "capital_gain = 0",
}

ROW_STATISTICS = {
    "n_rows": "count(*)",
    "bag_size": "min_by(bag_size, if(bag_size is null, null, row_id))",
    "bag_size_max": "max(bag_size)",
    "bag_has_capital_activity": "max(capital_activity_flag)",
    "bag_capital_activity_ratio": "avg(capital_activity_flag)",
    "bag_dependency_ratio": f"(count(*) - count_if({FULL_TIME_CONDITION})) / greatest(1, count_if({FULL_TIME_CONDITION}))",
    **{
        f"bag_{group}_ratio": f"count_if({condition}) / count(*)"
        for group, condition in MEMBER_CONDITIONS.items()
    },
    **{
        f"bag_{measure}_{agg_name}": template.format(expr)
        for measure, expr in MEASURES.items()
        for agg_name, template in AGGREGATE_TEMPLATES.items()
    },
}

# Categorical statistics, mapped to their source columns.
DISTINCT_COUNT_COLUMNS = {
    "bag_unique_relationships": "relationship",
    "bag_unique_occupations": "occupation",
    "bag_unique_workclass": "workclass",
}
MODE_COLUMNS = {
    f"bag_mode_{column}": column
    for column in (*HIGH_CARDINALITY_COLUMNS, *LOW_CARDINALITY_COLUMNS)
}

BELOW_MEAN_EDUCATION = "bag_education_vs_below"
FREQUENCY_COLUMNS = (
    DISTINCT_COUNT_COLUMNS | MODE_COLUMNS | {BELOW_MEAN_EDUCATION: "education_num"}
)


def statistic_names(
    measures: Sequence[str], agg_names: Sequence[str]
) -> tuple[str, ...]:
    return tuple(
        f"bag_{measure}_{agg_name}" for measure in measures for agg_name in agg_names
    )


def aggregate_households(
    persons: DataFrame,
    statistics: Sequence[str] | Mapping[str, str],
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate to one row per ``bag_id`` with ``extra_aggs`` and the requested statistics.

    Pass a mapping of alias to statistic to rename the output columns. Only the required aggregations are planned.
    """
    aliases = (
        statistics
        if isinstance(statistics, Mapping)
        else {name: name for name in statistics}
    )
    requested = list(dict.fromkeys(aliases.values()))
    members = persons.filter("bag_id is not null")
    agg_dfs = []
    if aggregates := [
        *extra_aggs,
        *(
            F.expr(ROW_STATISTICS[name]).alias(name)
            for name in requested
            if name in ROW_STATISTICS
        ),
    ]:
        agg_dfs.append(members.groupBy("bag_id").agg(*aggregates))
    if frequency_stats := [name for name in requested if name not in ROW_STATISTICS]:
        agg_dfs.append(_frequency_statistics(members, frequency_stats))
    households = reduce(lambda left, right: left.join(right, "bag_id"), agg_dfs)
    leading_columns = households.columns[: 1 + len(extra_aggs)]
    return households.selectExpr(
        *leading_columns,
        *(f"{statistic} as {name}" for name, statistic in aliases.items()),
    )


def compute_member_shares(
    df: DataFrame, conditions: Mapping[str, Column], key: str = "bag_id"
) -> DataFrame:
    """Compute the fraction of rows matching each condition per non-null ``key``. A null condition counts as false."""
    shares = (
        (count_if(condition) / count("*")).alias(name)
        for name, condition in conditions.items()
    )
    return df.dropna(subset=key).groupBy(key).agg(*shares)


def _frequency_statistics(members: DataFrame, statistics: Sequence[str]) -> DataFrame:
    """Compute distinct counts, modes and the fraction of members below the household's mean education level."""
    members = members.select("bag_id", *_get_frequency_columns(statistics))
    hot_keys = HotKeys(members, ["bag_id"])
    if not hot_keys.any():
        return _statistics_from_arrays(members, statistics)
    regular_df, skewed_df = hot_keys.separate(members)
    return _statistics_from_arrays(regular_df, statistics).unionByName(
        _statistics_from_counts(skewed_df, statistics)
    )


def _get_frequency_columns(statistics: Sequence[str]) -> list[str]:
    return sorted({FREQUENCY_COLUMNS[name] for name in statistics})


def _sorted_array_mode_sql(sorted_array: str) -> str:
    """Build SQL for the mode of a sorted string array: the first value on ties, null if it has no non-null values."""
    run_length = "if(value is null, 0, if(value = run.value, run.n + 1, 1))"
    initial_state = (
        "struct(string(null) as value, 0 as n, string(null) as best, 0 as most)"
    )
    mode_fields = f"if({run_length} > run.most, value, run.best) as best, greatest({run_length}, run.most) as most"
    return f"aggregate({sorted_array}, {initial_state}, (run, value) -> struct(value, {run_length} as n, {mode_fields})).best"


def _statistics_from_arrays(members: DataFrame, statistics: Sequence[str]) -> DataFrame:
    """Compute frequency statistics from a collected array of each household's members.

    This shuffles each member once, whereas a frequency table would have nearly one row per member and column.
    Spark sorts the rows to collect them and may spill, so string columns are packed into numbers for large inputs.
    """
    is_large = members.count() > PLAIN_TEXT_ROWS.get(members.sparkSession)
    packer = PackedTexts.of(members) if is_large else PackedTexts({})
    if packer.columns:
        members = members.withColumn("texts", F.expr(packer.packed())).drop(
            *packer.columns
        )

    def build_statistic_sql(name: str) -> str:
        column = FREQUENCY_COLUMNS[name]
        values = f"members.{column}"
        if column in packer.columns:
            values = f"transform(members.texts, number -> {packer.unpacked(column, 'number')})"
        if name in DISTINCT_COUNT_COLUMNS:
            return f"bigint(size(array_compact(array_distinct({values})))) as {name}"
        if name in MODE_COLUMNS:
            return f"{_sorted_array_mode_sql(f'sort_array(cast({values} as array<string>))')} as {name}"
        return f"size(filter({values}, level -> level * n_levels < level_total)) / size(members) as {name}"

    aggregates = [
        collect_list(struct(*members.drop("bag_id").columns)).alias("members")
    ]
    if BELOW_MEAN_EDUCATION in statistics:
        education_column = FREQUENCY_COLUMNS[BELOW_MEAN_EDUCATION]
        aggregates += [
            count(education_column).alias("n_levels"),
            F.sum(education_column).alias("level_total"),
        ]
    grouped_df = members.repartition("bag_id").groupBy("bag_id").agg(*aggregates)
    return grouped_df.selectExpr("bag_id", *map(build_statistic_sql, statistics))


def _statistics_from_counts(members: DataFrame, statistics: Sequence[str]) -> DataFrame:
    """Compute all statistics from one frequency table, without holding a household's values in memory."""

    def build_aggregate(name: str) -> Column:
        condition = f"feature = '{FREQUENCY_COLUMNS[name]}' and value is not null"
        if name in DISTINCT_COUNT_COLUMNS:
            return F.expr(f"count_if({condition}) as {name}")
        if name in MODE_COLUMNS:
            return F.expr(
                f"min(if({condition}, struct(-n_rows, value), null)).value as {name}"
            )
        # Education has few distinct levels, so the collected list stays small.
        level_counts = f"collect_list(if({condition}, struct(bigint(value) as level, n_rows), null))"
        total, n_non_null = (
            f"sum(if({condition}, {expr}, 0))"
            for expr in ("bigint(value) * n_rows", "n_rows")
        )
        n_below = f"aggregate({level_counts}, 0L, (n, step) -> n + if(step.level * {n_non_null} < {total}, step.n_rows, 0))"
        return F.expr(
            f"{n_below} / sum(if(feature = '{FREQUENCY_COLUMNS[name]}', n_rows, 0)) as {name}"
        )

    counts = value_counts(
        members, _get_frequency_columns(statistics), "string", by=["bag_id"]
    )
    return counts.groupBy("bag_id").agg(*map(build_aggregate, statistics))
