"""DuckDB reference queries for the evaluation jobs."""

from bagframe.plans.common_sql import (
    CLASSES,
    SUMMARY_STATISTICS,
    LABEL_INDEX,
    render_each,
    largest,
    unpivot_sql,
)

PREDICTIONS = f"""
SELECT *, {largest()} AS y_pred FROM holdout_scores WHERE y_true IN (0, 1, 2) AND p0 + p1 + p2 IS NOT NULL
"""

_F1_TEMPLATE = """2 * count(*) FILTER (y_true = {1} AND y_pred = {1})
    / greatest(1, count(y_pred) FILTER (y_true = {1}) + count(*) FILTER (y_pred = {1})) AS f1_{0}"""
F1_SCORES = f"{render_each(_F1_TEMPLATE, CLASSES)}, (f1_lower + f1_middle + f1_upper) / 3 AS macro_f1"

_THRESHOLDED_CLASS = largest(
    "p0 / (t0_pct / 100 + 1e-10)",
    "p1 / (t1_pct / 100 + 1e-10)",
    "p2 / ((100 - t0_pct - t1_pct) / 100 + 1e-10)",
)
_ARGMAX_WITH_TOLERANCE = """
    CASE WHEN p0 >= greatest(p0, p1, p2) - 1e-9 THEN 0 WHEN p1 >= greatest(p0, p1, p2) - 1e-9 THEN 1 ELSE 2 END"""
_MEAN_PROBABILITIES = "avg(p0) AS p0, avg(p1) AS p1, avg(p2) AS p2"


def _two_stage_class_sql(threshold: str) -> str:
    return f"""CASE WHEN p_lower >= {threshold} THEN 0
                    WHEN p_lower IS NOT NULL THEN CASE WHEN p_upper >= 0.5 THEN 2 WHEN p_upper < 0.5 THEN 1 END END"""


def _threshold_grid_sql(source: str) -> str:
    return f"""
    SELECT * REPLACE ({_THRESHOLDED_CLASS} AS y_pred)
    FROM (SELECT *, unnest([20, 25, 30, 35, 40]) AS t1_pct
          FROM (SELECT *, unnest([15, 20, 25, 30, 35]) AS t0_pct FROM {source}))
    """


CLASS_F1_REPORT = f"""
SELECT *, avg(f1) OVER (PARTITION BY model) AS macro_f1, f1 - macro_f1 AS gap_from_mean
FROM (SELECT model, y, count(*) FILTER (y_true = y) AS n_true, count(*) FILTER (y_pred = y) AS n_predicted,
             count(*) FILTER (y_true = y AND y_pred = y) AS n_correct,
             n_correct / greatest(1, n_predicted) AS "precision", n_correct / greatest(1, n_true) AS recall,
             2 * n_correct / greatest(1, n_true + n_predicted) AS f1
      FROM (SELECT *, unnest([0, 1, 2]) AS y FROM ({PREDICTIONS})) GROUP BY model, y)
"""

CONFUSION_MATRIX = f"""
SELECT model, (cell // 3)::INT AS y_true, (cell % 3)::INT AS y_pred,
       count(*) FILTER (3 * scored.y_true + scored.y_pred = cell) AS n_rows,
       n_rows / nullif(count(*) FILTER (scored.y_true = cell // 3), 0) AS share_of_true
FROM (SELECT *, unnest(range(9)) AS cell FROM ({PREDICTIONS})) AS scored GROUP BY model, cell
"""

FOLD_STABILITY = f"""
SELECT *, avg(macro_f1) OVER (PARTITION BY model) AS mean_macro_f1,
       stddev_pop(macro_f1) OVER (PARTITION BY model) AS std_macro_f1, std_macro_f1 <= 0.02 AS is_stable
FROM (SELECT model, fold, count(*) AS n_rows, {F1_SCORES}
      FROM ({PREDICTIONS}) WHERE fold IS NOT NULL GROUP BY model, fold)
"""

COMPARE_STRATEGIES = f"""
WITH predictions AS (
    SELECT 'model:' || model AS strategy, y_true, y_pred FROM ({PREDICTIONS})
    UNION ALL SELECT 'two_stage', y_true, {_two_stage_class_sql("0.4")} FROM stage_scores WHERE y_true IN (0, 1, 2)
)
SELECT *, macro_f1 - 0.710 AS macro_gain, f1_lower - 0.567 AS lower_gain,
       row_number() OVER (ORDER BY round(macro_f1, 9) DESC, strategy) = 1 AS is_best
FROM (SELECT strategy, count(*) AS n_rows, {F1_SCORES} FROM predictions WHERE y_pred IS NOT NULL GROUP BY strategy)
"""

THRESHOLD_SWEEP = f"""
SELECT swept.*, untuned.macro_f1 AS untuned_macro_f1,
       row_number() OVER (PARTITION BY model ORDER BY round(swept.macro_f1, 9) DESC, t0_pct, t1_pct) = 1 AS is_best
FROM (SELECT model, t0_pct, t1_pct, 100 - t0_pct - t1_pct AS t2_pct, {F1_SCORES}
      FROM ({_threshold_grid_sql(f"({PREDICTIONS})")}) GROUP BY model, t0_pct, t1_pct) AS swept
JOIN (SELECT model, {F1_SCORES} FROM ({PREDICTIONS}) GROUP BY model) AS untuned USING (model)
"""

TWO_STAGE_THRESHOLD_SWEEP = f"""
SELECT *, row_number() OVER (ORDER BY round(macro_f1, 9) DESC, threshold_pct) = 1 AS is_best
FROM (SELECT threshold_pct, count(y_pred) AS n_rows, count(y_true) - count(y_pred) AS n_invalid, {F1_SCORES}
      FROM (SELECT threshold_pct, y_true, {_two_stage_class_sql("threshold_pct / 100")} AS y_pred
            FROM unnest([30, 40, 50]) AS thresholds(threshold_pct) LEFT JOIN stage_scores ON y_true IN (0, 1, 2))
      GROUP BY threshold_pct)
"""

BLEND_AND_TUNE = f"""
WITH blended AS (
    SELECT *, {largest()} AS y_pred
    FROM (SELECT row_id, a.bag_id, a.y_true, {render_each("(a.p{0} + b.p{0}) / 2 AS p{0}", range(3))}
          FROM holdout_scores AS a JOIN holdout_scores AS b USING (row_id)
          WHERE a.model = 'boosted' AND b.model = 'forest')
    WHERE p0 + p1 + p2 IS NOT NULL
), best AS (
    SELECT t0_pct, t1_pct, {F1_SCORES} FROM ({_threshold_grid_sql("blended")}) WHERE y_true IN (0, 1, 2)
    GROUP BY t0_pct, t1_pct ORDER BY round(macro_f1, 9) DESC, t0_pct, t1_pct LIMIT 1
)
SELECT *, {_THRESHOLDED_CLASS} AS y_tuned
FROM (SELECT *, coalesce((SELECT t0_pct FROM best), 15) AS t0_pct, coalesce((SELECT t1_pct FROM best), 20) AS t1_pct
      FROM blended)
"""

BAG_VOTE = f"""
WITH members AS (
    SELECT *, {largest()} AS vote, count(y_true) OVER (PARTITION BY model, bag_id, y_true) AS support
    FROM holdout_scores WHERE bag_id IS NOT NULL AND p0 + p1 + p2 IS NOT NULL
)
SELECT model, bag_id, n_rows, p0, p1, p2, {_ARGMAX_WITH_TOLERANCE} AS pred_mean, {largest("v0", "v1", "v2")} AS pred_vote,
       greatest(v0, v1, v2) / n_rows AS vote_share, y_true
FROM (SELECT model, bag_id, count(*) AS n_rows, {_MEAN_PROBABILITIES}, {render_each("count(*) FILTER (vote = {0}) AS v{0}", range(3))},
             first(y_true ORDER BY support DESC, y_true) AS y_true
      FROM members GROUP BY model, bag_id)
"""

ERROR_PROFILE = f"""
SELECT model, if(y_pred = 0, 'correct', 'wrong') AS outcome, feature, {SUMMARY_STATISTICS}
FROM ({PREDICTIONS})
JOIN ({unpivot_sql("survey_train", ("education_num", "capital_gain", "hours_per_week"))}) USING (row_id)
WHERE y_true = 0 GROUP BY ALL
"""

_LOGGED_CLASS_TEMPLATE = f"""
    coalesce((SELECT {largest()} FROM holdout_scores AS scores
              WHERE scores.row_id = survey_train.row_id AND model = '{{0}}' AND p0 + p1 + p2 IS NOT NULL), -1)
        AS pred_{{0}}
"""
PREDICTION_TABLE = f"""
SELECT survey_train.row_id, survey_train.bag_id, {LABEL_INDEX} AS y_true, {render_each(_LOGGED_CLASS_TEMPLATE, ("boosted", "forest", "linear"))},
       coalesce({_two_stage_class_sql("0.4")}, -1) AS pred_two_stage
FROM survey_train LEFT JOIN stage_scores ON stage_scores.row_id = survey_train.row_id
WHERE stage_scores.row_id IS NOT NULL OR survey_train.row_id IN (SELECT row_id FROM holdout_scores)
"""

SUBMISSION_FROM_SCORES = f"""
WITH persons AS (
    SELECT bag_id, {_MEAN_PROBABILITIES} FROM (SELECT DISTINCT * FROM test_scores WHERE p0 + p1 + p2 IS NOT NULL)
    GROUP BY bag_id, row_id
)
SELECT bag_id, if(scored IS NULL, label, {_ARGMAX_WITH_TOLERANCE}) AS label, coalesce(scored, 0) AS n_persons
FROM submission_template
LEFT JOIN (SELECT bag_id, count(*) AS scored, {_MEAN_PROBABILITIES} FROM persons GROUP BY bag_id) USING (bag_id)
"""
