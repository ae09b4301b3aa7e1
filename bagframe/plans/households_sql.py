"""Reference SQL for the expected output of the household statistics jobs."""

from bagframe.plans.common_sql import (
    LOW_CARDINALITY_COLUMNS,
    HIGH_CARDINALITY_COLUMNS,
    render_each,
    unpivot_sql,
)

MODE_COLUMNS = (*HIGH_CARDINALITY_COLUMNS, *LOW_CARDINALITY_COLUMNS)
CAPITAL_MEASURES = ("capital_gain", "capital_loss", "net_capital")


def bag_statistics_sql(persons_table: str, group_keys: str = "bag_id") -> str:
    stats_template = """avg({0}) AS bag_{0}_mean, coalesce(stddev_samp({0}), 0) AS bag_{0}_std,
        max({0}) - min({0}) AS bag_{0}_range"""
    return f"""
    SELECT {group_keys}, count(*) AS n_rows, arg_min(bag_size, row_id) AS bag_size,
           {render_each(stats_template, ("education", "age", "hours"))},
           {render_each("max({0}) AS bag_{0}_max, avg({0}) AS bag_{0}_mean", CAPITAL_MEASURES)},
           {render_each("coalesce(stddev_samp({0}), 0) AS bag_{0}_std", CAPITAL_MEASURES)},
           avg(survey_duration_mins) AS bag_duration_mean, count(DISTINCT relationship) AS bag_unique_relationships,
           count(DISTINCT occupation) AS bag_unique_occupations, count(DISTINCT workclass) AS bag_unique_workclass,
           max(capital_activity_flag) AS bag_has_capital_activity
    FROM (SELECT * REPLACE (education_num::DOUBLE AS education), 1994 - year_of_birth::DOUBLE AS age,
                 hours_per_week::DOUBLE AS hours, net_capital_asset AS net_capital FROM {persons_table})
    WHERE bag_id IS NOT NULL GROUP BY {group_keys}
    """


def bag_composition_sql(persons_table: str, group_keys: str = "bag_id") -> str:
    return f"""
    SELECT {group_keys}, count(*) AS n_rows,
           count(*) FILTER (education_num >= 13) / n_rows AS bag_high_ed_ratio,
           count(*) FILTER (education_num <= 9) / n_rows AS bag_low_ed_ratio,
           count(*) FILTER (hours_per_week >= 35) / n_rows AS bag_full_time_ratio,
           count(*) FILTER (hours_per_week = 0) / n_rows AS bag_unemployed_ratio,
           count(*) FILTER (year_of_birth > 1964) / n_rows AS bag_young_ratio,
           count(*) FILTER (year_of_birth < 1939) / n_rows AS bag_senior_ratio,
           count(*) FILTER (capital_gain = 0) / n_rows AS bag_zero_capital_ratio,
           count(*) FILTER (education_num < mean_education) / n_rows AS bag_education_vs_below,
           avg(capital_activity_flag) AS bag_capital_activity_ratio,
           (n_rows - count(*) FILTER (hours_per_week >= 35)) / greatest(1, count(*) FILTER (hours_per_week >= 35))
               AS bag_dependency_ratio
    FROM (SELECT *, avg(education_num) OVER (PARTITION BY {group_keys}) AS mean_education FROM {persons_table})
    WHERE bag_id IS NOT NULL GROUP BY {group_keys}
    """


def bag_modes_sql(persons_table: str, group_keys: str = "bag_id") -> str:
    mode_template = "first(value ORDER BY n DESC, value) FILTER (feature = '{0}' AND value IS NOT NULL) AS bag_mode_{0}"
    return f"""
    SELECT {group_keys}, {render_each(mode_template, MODE_COLUMNS)}
    FROM (SELECT {group_keys}, feature, value, count(*) AS n FROM ({unpivot_sql(persons_table, MODE_COLUMNS, "VARCHAR")}) GROUP BY ALL)
    WHERE bag_id IS NOT NULL GROUP BY {group_keys}
    """


BAG_STATISTICS = bag_statistics_sql("survey_train")
BAG_COMPOSITION_RATIOS = bag_composition_sql("survey_train")
BAG_MODES = bag_modes_sql("survey_train")

_PERCENTILE_RANK_TEMPLATE = """
    CASE WHEN bag_id IS NOT NULL AND {0} IS NOT NULL THEN
        (rank() OVER (PARTITION BY bag_id ORDER BY {0} NULLS LAST) + (count(*) OVER (PARTITION BY bag_id, {0}) - 1) / 2)
        / count({0}) OVER (PARTITION BY bag_id)
    END AS {0}_percentile_in_bag
"""
BAG_PERCENTILE_RANKS = f"""
SELECT row_id, bag_id, {render_each(_PERCENTILE_RANK_TEMPLATE, ("education", "capital", "age"))}
FROM (SELECT row_id, bag_id, education_num AS education, capital_gain AS capital, 1994 - year_of_birth::BIGINT AS age
      FROM survey_train)
"""

BAG_LEADER_FLAGS = """
SELECT row_id, bag_id,
       if(education_num = top_education, 1, 0) AS is_most_educated,
       if(capital_gain = top_gain, 1, 0) AS is_primary_earner,
       education_num - mean_education AS education_vs_bag, capital_gain - mean_gain AS capital_vs_bag
FROM survey_train LEFT JOIN (
    SELECT bag_id, max(education_num) AS top_education, avg(education_num) AS mean_education,
           max(capital_gain) AS top_gain, avg(capital_gain) AS mean_gain
    FROM survey_train GROUP BY bag_id
) USING (bag_id)
"""
