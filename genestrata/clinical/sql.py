"""DuckDB reference SQL for the clinical queries, written against the raw tables."""

from genestrata.functions.sql import clean_text

PARTICIPANT_VISITS_CLEAN = f"""
SELECT participant_id, {clean_text("pasc_status")} AS pasc_status,
       {clean_text("symptom_cluster")} AS symptom_cluster, severity_score,
       days_since_acute_infection, age, {clean_text("sex")} AS sex, collection_date
FROM participant_visits
EXCEPT SELECT NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
"""

PARTICIPANT_SEVERITY_TREND = f"""
SELECT participant_id, count(*) AS visit_days, min(day) AS first_day, max(day) AS last_day,
       arg_min(severity, day) AS first_severity, arg_max(severity, day) AS last_severity,
       CASE WHEN count(*) > 1 THEN regr_slope(severity, day) END AS slope_per_day
FROM (
    SELECT participant_id, days_since_acute_infection AS day, avg(severity_score) AS severity
    FROM ({PARTICIPANT_VISITS_CLEAN})
    WHERE participant_id IS NOT NULL AND severity_score IS NOT NULL AND day IS NOT NULL
    GROUP BY ALL)
GROUP BY participant_id
"""
