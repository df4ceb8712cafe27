SELECT employee_id, survey_date, engagement_score::DOUBLE AS engagement_score, previous_date,
       previous_score::DOUBLE AS previous_score
FROM {{daily_engagement}}
WHERE is_latest AND engagement_score < 3 AND previous_score >= 3
