"""Reference SQL for the expected output of the fold jobs."""

from bagframe.plans.common_sql import (
    CAPITAL_COLUMNS,
    CLASSES,
    IS_CLASS,
    HIGH_CARDINALITY_COLUMNS,
    CAPITAL_RATIOS,
    LABEL_INDEX,
    render_each,
    unpivot_sql,
)
from bagframe.plans.households_sql import BAG_MODES, MODE_COLUMNS

_TARGET_ENCODED_COLUMNS = (*HIGH_CARDINALITY_COLUMNS, "interviewer_id")

GROUP_FOLDS = """
SELECT bag_id, count(*) AS n_rows, ((row_number() OVER (ORDER BY count(*) DESC, bag_id) - 1) % 5)::INT AS fold
FROM survey_train WHERE bag_id IS NOT NULL GROUP BY bag_id
"""

FOLD_INTEGRITY = f"""
SELECT model, fold, count(*) AS n_rows, count(DISTINCT bag_id) AS n_bags,
       count(DISTINCT bag_id) FILTER (n_folds > 1) AS split_bags, split_bags = 0 AS is_clean,
       {render_each("avg((y_true = {1})::INT) FILTER (y_true IN (0, 1, 2)) AS {0}_share", CLASSES)}
FROM (SELECT * REPLACE (coalesce(fold, -1) AS fold),
             count(DISTINCT coalesce(fold, -1)) OVER (PARTITION BY model, bag_id) AS n_folds FROM holdout_scores)
GROUP BY model, fold
"""

# One row per labelled person and feature, with the out-of-fold category count (n), target sum (s) and global mean (g).
_OUT_OF_FOLD_STATS = f"""
WITH labelled AS (SELECT *, {LABEL_INDEX} AS y FROM survey_train JOIN ({GROUP_FOLDS}) USING (bag_id) WHERE {IS_CLASS}),
v AS (SELECT row_id, bag_id, fold, y, feature, value FROM ({unpivot_sql("labelled", _TARGET_ENCODED_COLUMNS, "VARCHAR")})),
elsewhere AS (SELECT held_out AS fold, feature, value, y FROM v JOIN range(5) AS folds(held_out) ON v.fold <> held_out)
SELECT v.*, g, coalesce(n, 0) AS n, coalesce(s, 0) AS s
FROM v LEFT JOIN (SELECT fold, feature, avg(y) AS g FROM elsewhere GROUP BY ALL) USING (fold, feature)
LEFT JOIN (SELECT fold, feature, value, count(*) AS n, sum(y) AS s FROM elsewhere GROUP BY ALL)
    USING (fold, feature, value)
"""

OUT_OF_FOLD_TARGET_ENCODE = f"""
SELECT row_id, bag_id, fold, y,
       {render_each("max((s + 10 * g) / (n + 10)) FILTER (feature = '{0}') AS {0}_target_enc", _TARGET_ENCODED_COLUMNS)}
FROM ({_OUT_OF_FOLD_STATS}) GROUP BY ALL
"""

SMOOTHING_SWEEP = f"""
SELECT *, row_number() OVER (PARTITION BY feature ORDER BY round(mse, 9), smoothing) = 1 AS is_best
FROM (SELECT feature, smoothing, count(*) AS n_rows, avg(pow(y - (s + smoothing * g) / (n + smoothing), 2)) AS mse,
             avg(pow(y - g, 2)) AS baseline_mse
      FROM (SELECT *, unnest([1, 3, 10, 30, 100]) AS smoothing FROM ({_OUT_OF_FOLD_STATS})) GROUP BY ALL)
"""

_CAPITAL_FEATURES = [
    *CAPITAL_COLUMNS,
    "net_capital_clean",
    "capital_ratio",
    "capital_per_hour",
]
FOLD_FITTED_LIMITS = f"""
WITH derived AS (
    SELECT *, capital_gain - capital_loss AS net_capital_clean, {CAPITAL_RATIOS}
    FROM survey_train JOIN ({GROUP_FOLDS}) USING (bag_id)
), lines AS (SELECT held_out::INT AS fold, unnest({_CAPITAL_FEATURES}) AS feature FROM range(5) AS folds(held_out)),
elsewhere AS (
    SELECT lines.*, value, quantile_cont(value, 0.995) OVER (PARTITION BY lines.fold, lines.feature) AS cap
    FROM lines LEFT JOIN ({unpivot_sql("derived", _CAPITAL_FEATURES)}) AS v ON v.feature = lines.feature AND v.fold <> lines.fold
)
SELECT fold, feature, count(value) AS n, cap, coalesce(median(if(value > cap, cap, value)), 0) AS median
FROM elsewhere GROUP BY ALL
"""

_MODE_ENCODING_TEMPLATE = """
    if(bag_mode_{0} IS NULL, g,
       (coalesce(sum(fitted_y) OVER (PARTITION BY held_out_fold, bag_mode_{0}), 0) + 10 * g)
       / (count(fitted_y) OVER (PARTITION BY held_out_fold, bag_mode_{0}) + 10)) AS bag_mode_{0}_target_enc
"""
FOLD_BAG_ENCODINGS = f"""
WITH bags AS (
    SELECT *, unnest(range(5))::INT AS held_out_fold FROM ({BAG_MODES}) JOIN ({GROUP_FOLDS}) USING (bag_id)
    JOIN (SELECT bag_id, arg_min({LABEL_INDEX}, row_id) AS y FROM survey_train WHERE {IS_CLASS} GROUP BY bag_id) USING (bag_id)
), fitted AS (
    SELECT *, if(fold = held_out_fold, NULL, y) AS fitted_y, avg(fitted_y) OVER (PARTITION BY held_out_fold) AS g
    FROM bags
)
SELECT held_out_fold, bag_id, fold = held_out_fold AS is_validation, y, {render_each(_MODE_ENCODING_TEMPLATE, MODE_COLUMNS)} FROM fitted
"""
