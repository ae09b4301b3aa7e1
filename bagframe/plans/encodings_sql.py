"""DuckDB reference queries for the individual preprocessing jobs."""

from bagframe.plans.common_sql import (
    CAPITAL_COLUMNS,
    BOTH_SPLITS,
    LOW_CARDINALITY_COLUMNS,
    HIGH_CARDINALITY_COLUMNS,
    LABEL_INDEX,
    render_each,
    unpivot_sql,
)

CATEGORY_CODE_TABLE = f"""
WITH coded AS (
    SELECT split, feature, value AS category, count(*) AS n,
           (row_number() OVER (PARTITION BY split, feature ORDER BY value) - 1)::INT AS code
    FROM ({unpivot_sql(f"({BOTH_SPLITS})", LOW_CARDINALITY_COLUMNS, "VARCHAR")}) WHERE value IS NOT NULL GROUP BY split, feature, value
)
SELECT feature, category, coalesce(train.code, -1) AS train_code, coalesce(test.code, -1) AS test_own_code,
       coalesce(train.n, 0) AS train_rows, coalesce(test.n, 0) AS test_rows,
       test_rows > 0 AND train_code <> test_own_code AS codes_differ
FROM (FROM coded WHERE split = 'train') AS train FULL JOIN (FROM coded WHERE split = 'test') AS test
USING (feature, category)
"""

TARGET_ENCODING_TABLE = f"""
SELECT *, (n_rows * mean_y + 10 * global_mean) / (n_rows + 10) AS encoding
FROM (SELECT feature, value AS category, count(*) AS n_rows, avg({LABEL_INDEX}) AS mean_y,
             (SELECT avg({LABEL_INDEX}) FROM survey_train) AS global_mean
      FROM ({unpivot_sql("survey_train", (*HIGH_CARDINALITY_COLUMNS, "interviewer_id"), "VARCHAR")})
      WHERE value IS NOT NULL GROUP BY feature, value)
"""

_FREQUENCY_TEMPLATE = """
    CASE WHEN {0} IS NOT NULL THEN
        count(*) FILTER (split = 'train') OVER (PARTITION BY {0})
        / greatest(1, count({0}) FILTER (split = 'train') OVER ())
    END AS {0}_freq
"""
FREQUENCY_ENCODE = f"""
SELECT split, row_id, {render_each(_FREQUENCY_TEMPLATE, ("occupation", "workclass", "native_country", "interviewer_id"))}
FROM ({BOTH_SPLITS})
"""

CLIP_TEMPLATE = """if({0} > quantile_cont({0}, 0.995) FILTER (split = 'train') OVER (),
    quantile_cont({0}, 0.995) FILTER (split = 'train') OVER (), {0}) AS {0}"""
IMPUTE_TEMPLATE = "coalesce({0}, median({0}::DOUBLE) FILTER (split = 'train') OVER (), 0)::DOUBLE AS {0}"

_NUMERIC_COLUMNS = (
    *CAPITAL_COLUMNS,
    "education_num",
    "hours_per_week",
    "year_of_birth",
    "survey_duration_mins",
)
CLIP_AND_IMPUTE = f"""
WITH capped AS (
    SELECT * REPLACE ({render_each(CLIP_TEMPLATE, CAPITAL_COLUMNS)}), {render_each("p.{0} AS raw_{0}", _NUMERIC_COLUMNS)} FROM ({BOTH_SPLITS}) AS p
)
SELECT split, row_id, {render_each(IMPUTE_TEMPLATE, _NUMERIC_COLUMNS)},
       {render_each("if(raw_{0} > capped.{0}, 1, 0)", CAPITAL_COLUMNS, " + ")} AS n_capped,
       {render_each("if(raw_{0} IS NULL, 1, 0)", _NUMERIC_COLUMNS, " + ")} AS n_filled
FROM capped
"""
