"""Reference SQL for the expected output of the CSV export job."""

from bagframe.plans.common_sql import BOTH_SPLITS

EXPORT_WITHOUT_NOISE = f"""
SELECT * EXCLUDE (processing_flag, survey_year, currency_code, poverty_line_usd, is_adult_flag, person_idx,
                  annual_hours_est)
FROM ({BOTH_SPLITS})
"""
