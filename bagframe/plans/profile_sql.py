"""Reference SQL defining the expected output of the data profiling reports."""

from bagframe.plans.common_sql import (
    CAPITAL_COLUMNS,
    BOTH_SPLITS,
    CLASSES,
    SUMMARY_STATISTICS,
    LOW_CARDINALITY_COLUMNS,
    IS_CLASS,
    HIGH_CARDINALITY_COLUMNS,
    QUARTILES,
    LABEL_INDEX,
    render_each,
    unpivot_sql,
)
from bagframe.sources.schemas import LABELLED_FIELDS, PERSON_FIELDS

_TEXT_COLUMNS = (
    "currency_code",
    "education_tier",
    *HIGH_CARDINALITY_COLUMNS,
    *LOW_CARDINALITY_COLUMNS,
)
_NUMERIC_COLUMNS = [
    name
    for name in PERSON_FIELDS
    if name not in (*_TEXT_COLUMNS, "bag_id", "person_idx")
]

_CLASS_SHARES = render_each(
    f"count(*) FILTER (label = '{{0}}') / count(*) FILTER ({IS_CLASS}) AS {{0}}_share",
    CLASSES,
)
_PEARSON = "count(a) AS n, CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(a, b) END AS r"


def _box_statistics_sql(values_sql: str, group_by: str, count_alias: str) -> str:
    return f"""
    WITH v AS ({values_sql}), box AS (SELECT {group_by}, {QUARTILES} FROM v GROUP BY ALL)
    SELECT {group_by}, count(*) AS {count_alias}, q1, median, q3, min(value) FILTER (inside) AS whisker_low,
           max(value) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS n_outliers
    FROM (SELECT *, value BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
          FROM v JOIN box USING ({group_by}) WHERE value IS NOT NULL)
    GROUP BY ALL
    """


CLASS_BALANCE = f"""
WITH labels AS (
    SELECT label, count(*) AS n_rows, count(DISTINCT bag_id) AS n_bags FROM survey_train
    WHERE label IS NOT NULL GROUP BY label
), classes AS (SELECT * FROM labels WHERE {IS_CLASS})
SELECT *, 100 * n_rows / sum(n_rows) OVER () AS pct,
       label IN (SELECT label FROM classes ORDER BY n_rows, label LIMIT 1) AS is_minority,
       label IN (SELECT label FROM classes ORDER BY n_rows DESC, label LIMIT 1) AS is_majority,
       CASE WHEN {IS_CLASS} THEN (SELECT max(n_rows) FROM classes) / n_rows END AS imbalance_ratio
FROM labels
"""

CATEGORY_CLASS_SHARES = f"""
SELECT feature, value AS category, count(*) OVER (PARTITION BY feature) AS n_categories,
       count(*) FILTER ({IS_CLASS}) AS n_rows, {_CLASS_SHARES}
FROM ({unpivot_sql("survey_train", _TEXT_COLUMNS, "VARCHAR")}) WHERE value IS NOT NULL GROUP BY feature, value
QUALIFY n_rows > 0
    AND (n_categories <= 15 OR row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, value) <= 10)
"""

EDUCATION_TIER_BY_CLASS = f"""
SELECT education_tier, list_position(['Primary', 'Secondary', 'Higher'], education_tier) - 1 AS tier_order,
       {render_each("count(*) FILTER (label = '{0}') AS n_{0}", CLASSES)}, {_CLASS_SHARES}
FROM survey_train WHERE {IS_CLASS} AND education_tier IN ('Primary', 'Secondary', 'Higher') GROUP BY education_tier
"""

BAG_AUDIT = f"""
SELECT bag_id, arg_min(bag_size, row_id) AS declared_size, count(person_idx) AS n_members,
       declared_size IS DISTINCT FROM n_members AS size_mismatch,
       string_agg(DISTINCT label, ', ' ORDER BY label) AS labels,
       coalesce(NOT regexp_full_match(labels, '[a-z]+'), false) AS is_mixed,
       {render_each("avg((label = '{0}')::INT) AS {0}_share", CLASSES)}
FROM survey_train WHERE bag_id IS NOT NULL GROUP BY bag_id
"""

BAG_SIZE_DISTRIBUTION = f"""
WITH audit AS ({BAG_AUDIT})
SELECT measure, size, count(*) AS n_bags, count(*) FILTER (size_mismatch) AS n_mismatched
FROM (SELECT 'declared' AS measure, declared_size AS size, size_mismatch FROM audit
      UNION ALL SELECT 'actual', n_members, size_mismatch FROM audit)
WHERE size IS NOT NULL GROUP BY ALL
"""

BAG_SIZE_BY_CLASS = _box_statistics_sql(
    f"""SELECT DISTINCT bag_id, label, declared_size::DOUBLE AS value
        FROM survey_train JOIN ({BAG_AUDIT}) USING (bag_id) WHERE {IS_CLASS}""",
    "label",
    "n_bags",
)

MIXED_LABEL_COMBINATIONS = f"""
WITH audit AS ({BAG_AUDIT})
SELECT labels, count(*) AS n_bags, row_number() OVER (ORDER BY count(*) DESC, labels)::INT AS combination_rank,
       100 * count(*) / (SELECT count(*) FROM audit) AS pct_of_bags
FROM audit WHERE is_mixed GROUP BY labels QUALIFY combination_rank <= 10
"""

_COMPOSITION_COLUMNS = (
    "education_num",
    "hours_per_week",
    "year_of_birth",
    "capital_gain",
    "capital_loss",
)
_SPLITS = ("train", "test")
TRAIN_TEST_COMPOSITION = f"""
WITH bags AS (
    SELECT split, count(*) AS n_rows, {render_each("avg({0}) AS {0}", _COMPOSITION_COLUMNS)}
    FROM ({BOTH_SPLITS}) WHERE bag_id IS NOT NULL GROUP BY split, bag_id
)
SELECT feature AS measure,
       {render_each("count(value) FILTER (split = '{0}') AS {0}_bags", _SPLITS)},
       {render_each("avg(value) FILTER (split = '{0}') AS {0}_mean", _SPLITS)},
       {render_each("stddev_samp(value) FILTER (split = '{0}') AS {0}_std", _SPLITS)},
       {render_each("median(value) FILTER (split = '{0}') AS {0}_median", _SPLITS)},
       (test_mean - train_mean) / nullif(train_std, 0) AS shift
FROM unnest({["n_rows", *_COMPOSITION_COLUMNS]}) AS measures(feature)
LEFT JOIN ({unpivot_sql("bags", ["n_rows", *_COMPOSITION_COLUMNS])}) USING (feature) GROUP BY feature
"""


def _nulls(split: str, columns: list[str]) -> str:
    return render_each(
        f"""SELECT '{{0}}' AS column_name, count(*) - count({{0}}) AS {split}_nulls,
                   100 * {split}_nulls / nullif(count(*), 0) AS {split}_pct FROM survey_{split}""",
        columns,
        " UNION ALL ",
    )


NULL_REPORT = f"""
SELECT *, row_number() OVER (ORDER BY train_nulls DESC, column_name)::INT AS null_rank
FROM ({_nulls("train", list(LABELLED_FIELDS))}) LEFT JOIN ({_nulls("test", list(PERSON_FIELDS))}) USING (column_name)
WHERE train_nulls > 0
"""

CORRELATION_MATRIX = f"""
WITH v AS (SELECT row_id, feature, value FROM ({unpivot_sql("survey_train", _NUMERIC_COLUMNS)}) WHERE value IS NOT NULL),
pairs AS (SELECT feature_a, unnest({_NUMERIC_COLUMNS}) AS feature_b FROM unnest({_NUMERIC_COLUMNS}) AS names(feature_a))
SELECT feature_a, feature_b, {_PEARSON}
FROM pairs LEFT JOIN (FROM v AS x(row_id, feature_a, a) JOIN v AS y(row_id, feature_b, b) USING (row_id))
USING (feature_a, feature_b) GROUP BY ALL
"""

LABEL_CORRELATIONS = f"""
WITH v AS (
    SELECT feature, value AS a, {LABEL_INDEX} AS b FROM ({unpivot_sql("survey_train", _NUMERIC_COLUMNS)}) WHERE a IS NOT NULL AND {IS_CLASS}
)
SELECT *, row_number() OVER (ORDER BY round(abs(r), 9) DESC NULLS LAST, feature)::INT AS r_rank
FROM (SELECT feature, {_PEARSON} FROM unnest({_NUMERIC_COLUMNS}) AS names(feature) LEFT JOIN v USING (feature) GROUP BY ALL)
"""

_CARDINALITY_TEMPLATE = """
    SELECT '{0}' AS column_name, count(*) AS n_distinct, max(n) / sum(n) AS top_share
    FROM (SELECT count(*) AS n FROM survey_train WHERE {0} IS NOT NULL GROUP BY {0})
"""
SUGGEST_DROP_COLUMNS = f"""
WITH screened AS (
    SELECT *, CASE WHEN column_name IN ('bag_id', 'person_idx') THEN 'identifier' WHEN n_distinct <= 1 THEN 'constant'
                   WHEN top_share > 0.95 THEN 'near_constant' END AS dropped
    FROM ({render_each(_CARDINALITY_TEMPLATE, PERSON_FIELDS, " UNION ALL ")})
), informative AS (SELECT column_name FROM screened WHERE dropped IS NULL),
twins AS (
    SELECT feature_a AS column_name, min(feature_b) AS twin FROM ({CORRELATION_MATRIX})
    WHERE abs(r) > 0.999999999 AND feature_a < feature_b
      AND feature_a IN (FROM informative) AND feature_b IN (FROM informative)
    GROUP BY feature_a
)
SELECT column_name, n_distinct, top_share, coalesce(dropped, if(twin IS NULL, 'keep', 'redundant')) AS verdict, twin
FROM screened LEFT JOIN twins USING (column_name)
"""

_EXTERNAL_COLUMNS = (
    "poverty_line_usd",
    "is_adult_flag",
    "survey_year",
    "currency_code",
)
_LEAKAGE_CANDIDATE_COLUMNS = (
    *_EXTERNAL_COLUMNS,
    "interviewer_id",
    "processing_flag",
    "person_idx",
    "bag_id",
    "bag_size",
)
_RANKED_VALUES_TEMPLATE = """
    SELECT '{0}' AS column_name, row_number() OVER (ORDER BY count(*) DESC, {0})::INT AS value_rank,
           {0}::VARCHAR AS value, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share,
           count(*) OVER () AS n_distinct
    FROM survey_train WHERE {0} IS NOT NULL GROUP BY {0}
"""
LEAKAGE_REPORT = f"""
SELECT * REPLACE (if(column_name = 'processing_flag', printf('%.1f', TRY_CAST(value AS DOUBLE)), value) AS value),
       CASE WHEN n_distinct = 1 THEN 'constant'
            WHEN max(share) OVER (PARTITION BY column_name) > 0.95 THEN 'near_constant'
            WHEN column_name IN {_EXTERNAL_COLUMNS} THEN 'potential_leakage' ELSE 'ok' END AS verdict
FROM ({render_each(_RANKED_VALUES_TEMPLATE, _LEAKAGE_CANDIDATE_COLUMNS, " UNION ALL ")}) WHERE value_rank <= 3
"""

NOISE_COLUMN_VALUE_COUNTS = f"""
SELECT feature AS column_name, value, count(*) AS n_rows
FROM ({unpivot_sql("survey_train", (*_EXTERNAL_COLUMNS, "processing_flag"), "VARCHAR")}) WHERE value IS NOT NULL GROUP BY ALL
"""

_HISTOGRAM_COLUMNS = (
    "survey_year",
    "processing_flag",
    "is_adult_flag",
    "interviewer_id",
    "poverty_line_usd",
)
NOISE_COLUMN_HISTOGRAMS = f"""
WITH v AS (SELECT feature, value FROM ({unpivot_sql("survey_train", _HISTOGRAM_COLUMNS)}) WHERE value IS NOT NULL),
spans AS (SELECT feature, count(DISTINCT value) AS kinds, min(value) AS low, max(value) AS high FROM v GROUP BY feature)
SELECT feature AS column_name, (row_number() OVER (PARTITION BY feature ORDER BY value) - 1)::INT AS bin,
       value AS bin_low, value AS bin_high, count(*) AS n_rows
FROM v JOIN spans USING (feature) WHERE kinds <= 20 GROUP BY feature, value
UNION ALL
SELECT bins.feature, bin::INT, low + (high - low) * bin / 50, low + (high - low) * (bin + 1) / 50, count(value)
FROM (SELECT *, unnest(range(50)) AS bin FROM spans WHERE kinds > 20) AS bins
LEFT JOIN v ON v.feature = bins.feature AND bin = least(49, floor(50 * (value - low) / (high - low)))
GROUP BY ALL
"""

INTERVIEWER_PURITY = f"""
WITH workload AS (
    SELECT interviewer_id, count(*) AS n_rows, count(DISTINCT bag_id) AS n_bags,
           (count(DISTINCT label) FILTER ({IS_CLASS}))::INT AS n_classes
    FROM survey_train WHERE interviewer_id IS NOT NULL GROUP BY interviewer_id
), leaning AS (
    SELECT interviewer_id, label AS modal_class,
           count(*) / sum(count(*)) OVER (PARTITION BY interviewer_id) AS modal_share
    FROM survey_train WHERE {IS_CLASS} GROUP BY interviewer_id, label
    QUALIFY row_number() OVER (PARTITION BY interviewer_id ORDER BY count(*) DESC, label) = 1
)
SELECT *, n_classes = 1 AS single_class FROM workload LEFT JOIN leaning USING (interviewer_id)
"""

ID_ORDER_LEAKAGE = f"""
WITH bags AS (
    SELECT bag_id, arg_min(label, row_id) AS label FROM survey_train WHERE bag_id IS NOT NULL AND {IS_CLASS} GROUP BY 1
), runs AS (
    SELECT *, row_number() OVER (ORDER BY bag_id) - row_number() OVER (PARTITION BY label ORDER BY bag_id) AS run,
           count(*) OVER () AS everyone
    FROM bags
)
SELECT label, count(*) AS n_bags, min(bag_id) AS min_bag_id, max(bag_id) AS max_bag_id, count(DISTINCT run) AS n_runs,
       max(length) AS longest_run, n_bags * (everyone - n_bags + 1) / everyone AS expected_runs,
       n_runs / expected_runs AS run_ratio
FROM (SELECT *, count(*) OVER (PARTITION BY label, run) AS length FROM runs) GROUP BY label, everyone
"""

DESCRIBE_NUMERIC = f"""
SELECT feature, {SUMMARY_STATISTICS}
FROM unnest({_NUMERIC_COLUMNS}) AS names(feature) LEFT JOIN ({unpivot_sql("survey_train", _NUMERIC_COLUMNS)}) USING (feature) GROUP BY ALL
"""

CAPITAL_BY_CLASS = f"""
WITH grouped AS (FROM survey_train WHERE {IS_CLASS} UNION ALL SELECT * REPLACE ('all' AS label) FROM survey_train)
SELECT feature, label, count(*) AS n_rows, avg(value) AS mean, median(value) AS median, stddev_samp(value) AS std,
       max(value) AS max_value, count(*) FILTER (value = 0) AS n_zero, n_zero / n_rows AS zero_share,
       count(*) FILTER (value > 0) / n_rows AS positive_share
FROM ({unpivot_sql("grouped", (*CAPITAL_COLUMNS, "capital_activity_flag"))}) GROUP BY feature, label
"""

_BOX_PLOT_COLUMNS = (
    "education_num",
    "hours_per_week",
    "survey_duration_mins",
    "annual_hours_est",
    "year_of_birth",
)
BOX_STATS_BY_CLASS = _box_statistics_sql(
    f"""SELECT feature, label, value FROM ({unpivot_sql("survey_train", (*_BOX_PLOT_COLUMNS, *CAPITAL_COLUMNS))})
        WHERE {IS_CLASS} AND (value > 0 OR feature IN {_BOX_PLOT_COLUMNS})""",
    "feature, label",
    "n",
)

CAPITAL_GAIN_DENSITY = f"""
WITH v AS (SELECT label, capital_gain AS value FROM survey_train WHERE {IS_CLASS} AND capital_gain IS NOT NULL),
curves AS (
    SELECT label, stddev_samp(value) * pow(count(*), -0.2) AS bandwidth,
           min(value) - 3 * bandwidth AS low, max(value) + 3 * bandwidth AS high
    FROM v GROUP BY label HAVING count(DISTINCT value) > 1
), heights AS (
    SELECT label, point::INT AS point, low + (high - low) * point / 199 AS x, bandwidth,
           avg(exp(-pow((low + (high - low) * point / 199 - value) / bandwidth, 2) / 2) / bandwidth) AS height
    FROM (SELECT *, unnest(range(200)) AS point FROM curves) JOIN v USING (label) GROUP BY ALL
)
SELECT label, point, x, bandwidth, if(height / sqrt(2 * pi()) < 1e-15, 0, height / sqrt(2 * pi())) AS density
FROM heights
"""

CAPITAL_SCATTER_WINDOW = f"""
SELECT label, capital_gain, capital_loss, count(*) AS n_rows, gain_limit, loss_limit
FROM (SELECT *, quantile_cont(capital_gain, 0.99) OVER () AS gain_limit,
             quantile_cont(capital_loss, 0.99) OVER () AS loss_limit FROM survey_train)
WHERE {IS_CLASS} AND capital_gain BETWEEN 0 AND gain_limit AND capital_loss BETWEEN 0 AND loss_limit GROUP BY ALL
"""

PROFILE_SURVEY = f"""
WITH balance AS ({CLASS_BALANCE}), audit AS ({BAG_AUDIT}), purity AS ({INTERVIEWER_PURITY})
SELECT (SELECT count(*) FROM survey_train) AS train_rows,
       (SELECT count(*) FROM survey_test) AS test_rows,
       {render_each("(SELECT 100 * avg((label = '{0}')::INT) FROM survey_train) AS {0}_pct", CLASSES)},
       (SELECT label FROM balance WHERE is_minority) AS minority_class,
       (SELECT label FROM balance WHERE is_majority) AS majority_class,
       (SELECT imbalance_ratio FROM balance WHERE is_minority) AS imbalance_ratio,
       (SELECT count(*) FROM audit) AS total_bags,
       (SELECT coalesce(list_sort(list_distinct(list(declared_size))), []) FROM audit) AS bag_sizes,
       (SELECT count(*) FROM audit WHERE size_mismatch) AS size_mismatch_bags,
       (SELECT count(*) FROM audit WHERE is_mixed) AS mixed_label_bags,
       (SELECT count(*)::INT FROM ({NULL_REPORT})) AS columns_with_nulls,
       (SELECT count(*) FROM purity) AS interviewers,
       (SELECT avg(n_rows) FROM purity) AS rows_per_interviewer,
       (SELECT count(*) FROM purity WHERE single_class) AS single_class_interviewers
"""
