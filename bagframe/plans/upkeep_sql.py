"""Reference SQL defining the expected table contents after the entire feed has been merged."""

from bagframe.plans.common_sql import LATEST_MESSAGES
from bagframe.plans.households_sql import bag_composition_sql, bag_statistics_sql
from bagframe.sources.schemas import LABELLED_FIELDS

_FIELD_LIST = ", ".join(LABELLED_FIELDS)

MERGE_SURVEY_FEED = f"""
WITH newest AS ({LATEST_MESSAGES})
SELECT {_FIELD_LIST}, 'feed' AS source, message_id AS source_id, 'updated' AS change
FROM newest SEMI JOIN survey_train USING (bag_id, person_idx)
UNION ALL
SELECT {_FIELD_LIST}, 'feed', message_id, 'inserted' FROM newest ANTI JOIN survey_train USING (bag_id, person_idx)
UNION ALL
SELECT {_FIELD_LIST}, 'train', row_id, 'unchanged' FROM survey_train ANTI JOIN newest USING (bag_id, person_idx)
WHERE bag_id IS NOT NULL AND person_idx IS NOT NULL
QUALIFY row_id = max(row_id) OVER (PARTITION BY bag_id, person_idx)
"""

REFRESH_BAG_STATISTICS = f"""
WITH newest AS ({LATEST_MESSAGES}),
persons AS (
    SELECT row_id, {_FIELD_LIST} FROM survey_train ANTI JOIN newest USING (bag_id, person_idx)
    UNION ALL SELECT message_id, {_FIELD_LIST} FROM newest
)
SELECT bag_id, n_rows, bag_education_mean, bag_education_std, bag_hours_mean, bag_capital_gain_mean,
       bag_capital_gain_max, bag_full_time_ratio, bag_dependency_ratio,
       CASE WHEN bag_id NOT IN (SELECT bag_id FROM survey_train WHERE bag_id IS NOT NULL) THEN 'inserted'
            WHEN bag_id IN (SELECT bag_id FROM newest) THEN 'updated' ELSE 'unchanged' END AS change
FROM ({bag_statistics_sql("persons")}) JOIN ({bag_composition_sql("persons")}) USING (bag_id, n_rows)
"""
