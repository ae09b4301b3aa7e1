"""Reference SQL defining the expected output of the sample weighting jobs."""

from bagframe.plans.common_sql import IS_CLASS, LABEL_INDEX, render_each

SAMPLE_WEIGHT_VARIANTS = f"""
SELECT row_id, bag_id, {LABEL_INDEX} AS y, 1::DOUBLE AS uniform,
       count(*) OVER () / (count(DISTINCT label) OVER () * count(*) OVER (PARTITION BY label)) AS balanced,
       [1.5, 0.7, 0.8][y + 1]::DOUBLE AS class_only,
       class_only * if(y = 0 AND capital_gain > 0, 2, 1) * if(y = 0 AND education_num >= 13, 1.8, 1)
                  * if(y = 0 AND capital_gain > 0 AND hours_per_week >= 35, 1.5, 1) AS class_signal,
       if(class_signal > 2, class_signal * 1.5, class_signal) AS amplified
FROM survey_train WHERE {IS_CLASS}
"""

WEIGHT_SUMMARY = f"""
SELECT variant, y, count(*) AS n_rows, sum(weight) AS effective_rows,
       sum(weight) / sum(sum(weight)) OVER (PARTITION BY variant) AS effective_share,
       min(weight) AS min_weight, max(weight) AS max_weight
FROM ({SAMPLE_WEIGHT_VARIANTS}) UNPIVOT (weight FOR variant IN (uniform, balanced, class_only, class_signal, amplified))
GROUP BY variant, y
"""

FOCAL_WEIGHTS = f"""
SELECT row_id, model, y_true, [p0, p1, p2][y_true + 1] AS p_true, pow(1 - p_true, 2) AS focal_weight,
       [{render_each("focal_weight * (p{0} - (y_true = {0})::INT)", range(3))}] AS gradient,
       [{render_each("focal_weight * p{0} * (1 - p{0})", range(3))}] AS hessian
FROM (SELECT * REPLACE ({render_each("least(0.999999, greatest(0.000001, p{0})) AS p{0}", range(3))})
      FROM holdout_scores WHERE y_true IN (0, 1, 2) AND p0 + p1 + p2 IS NOT NULL)
"""
