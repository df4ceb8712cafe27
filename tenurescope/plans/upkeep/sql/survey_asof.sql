SELECT employment_sk, survey_id, (full_date - survey_date)::INT AS survey_age_days,
       manager_relationship_score::DOUBLE AS manager_relationship_score,
       workload_score::DOUBLE AS workload_score, career_growth_score::DOUBLE AS career_growth_score,
       (f.engagement_score - coalesce(s.engagement_score, 3.5))::DOUBLE AS engagement_gap
FROM fact_employment f
JOIN dim_date ON date_id = snapshot_date_id
LEFT JOIN dim_engagement_survey s ON s.employee_id = f.employee_id AND survey_date <= full_date
QUALIFY row_number() OVER (PARTITION BY employment_sk ORDER BY survey_date DESC, survey_id DESC) = 1
