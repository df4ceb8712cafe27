-- One scored survey per employee and day, each with the one before it.
WITH kept AS (
    SELECT * FROM dim_engagement_survey
    WHERE employee_id IS NOT NULL AND survey_date IS NOT NULL AND engagement_score IS NOT NULL
    QUALIFY survey_id = max(survey_id) OVER (PARTITION BY employee_id, survey_date)
)
SELECT *, lag(survey_date) OVER timeline AS previous_date,
       lag(engagement_score) OVER timeline AS previous_score,
       lead(survey_date) OVER timeline IS NULL AS is_latest
FROM kept
WINDOW timeline AS (PARTITION BY employee_id ORDER BY survey_date)
