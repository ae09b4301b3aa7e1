"""DuckDB reference queries for the expected output of the streaming jobs once all input has been processed."""

from bagframe.plans.common_sql import (
    CLASSES,
    HIGH_CARDINALITY_COLUMNS,
    LATEST_MESSAGES,
    CAPITAL_RATIOS,
    LABEL_INDEX,
    render_each,
    log1p,
)
from bagframe.plans.encodings_sql import CLIP_TEMPLATE, TARGET_ENCODING_TABLE
from bagframe.plans.evaluation_sql import F1_SCORES, PREDICTIONS

STREAM_DAILY_PROFILE = f"""
SELECT make_timestamp(epoch_us(coalesce(recorded_at, received_at)))::DATE AS survey_day, count(*) AS n_messages,
       {render_each("count(*) FILTER (label = '{0}') AS n_{0}", CLASSES)},
       count(*) FILTER (epoch_us(received_at) - epoch_us(recorded_at) > 86400000000) AS n_late,
       count(*) FILTER (bag_id IS NULL OR education_num IS NULL OR hours_per_week IS NULL OR capital_gain IS NULL)
           AS n_incomplete,
       avg(capital_gain) AS mean_capital_gain, count(*) FILTER (capital_gain = 0) / count(*) AS zero_gain_share
FROM (SELECT DISTINCT * FROM survey_feed) GROUP BY survey_day
"""

STREAM_F1_MONITOR = f"""
SELECT model, count(*) AS n_rows, [{render_each("count(*) FILTER (3 * y_true + y_pred = {0})", range(9))}] AS confusion,
       {F1_SCORES}, macro_f1 > 0.72 AND f1_lower > 0.6 AS meets_targets
FROM ({PREDICTIONS}) GROUP BY model
"""

STREAM_BAG_STATISTICS = f"""
SELECT bag_id, count(*) AS n_members, max(bag_size) AS declared_size,
       coalesce(n_members >= declared_size, false) AS is_complete,
       avg(education_num) AS bag_education_mean, coalesce(stddev_samp(education_num), 0) AS bag_education_std,
       avg(hours_per_week) AS bag_hours_mean, max(capital_gain) AS bag_capital_gain_max,
       count(*) FILTER (hours_per_week >= 35) / count(*) AS bag_full_time_ratio,
       count(DISTINCT occupation) AS bag_unique_occupations
FROM ({LATEST_MESSAGES}) GROUP BY bag_id
"""

_FROZEN_ENCODING_TEMPLATE = f"""
    coalesce((SELECT encoding FROM encodings WHERE feature = '{{0}}' AND category = records.{{0}}),
             (SELECT avg({LABEL_INDEX}) FROM survey_train)) AS {{0}}_target_enc
"""
STREAM_MEMBER_FEATURES = f"""
WITH encodings AS ({TARGET_ENCODING_TABLE}),
records AS (
    SELECT *, {CAPITAL_RATIOS}, {log1p("capital_gain")} AS log_capital_gain
    FROM (SELECT 'train' AS split, * FROM survey_train
          UNION ALL BY NAME SELECT DISTINCT 'feed' AS split, * FROM survey_feed)
), features AS (
    SELECT message_id, bag_id, person_idx, 1994 - year_of_birth::BIGINT AS age,
           if(hours_per_week >= 35, 1, 0) AS works_full_time,
           {render_each(CLIP_TEMPLATE, ("capital_gain", "capital_ratio", "capital_per_hour"))}, log_capital_gain,
           {render_each(_FROZEN_ENCODING_TEMPLATE, HIGH_CARDINALITY_COLUMNS)}
    FROM records
)
SELECT * FROM features WHERE message_id IS NOT NULL
"""
