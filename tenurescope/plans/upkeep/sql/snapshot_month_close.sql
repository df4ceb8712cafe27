WITH months(snapshot_month) AS (
    VALUES (DATE '2026-01-01'), (DATE '2026-02-01'), (DATE '2026-03-01')
), panel AS (
    SELECT *
    FROM dim_employee
    ANTI JOIN (FROM fact_employment WHERE attrition_flag) USING (employee_id)
    JOIN months ON snapshot_month >= hire_date
    LEFT JOIN {{latest_feed_measures}} USING (employee_id, snapshot_month)
    QUALIFY bool_or(attrition_flag) OVER (
        PARTITION BY employee_id ORDER BY snapshot_month
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) IS NOT TRUE
)
SELECT (SELECT coalesce(max(employment_sk), 0) FROM fact_employment)
           + row_number() OVER (ORDER BY employee_id, snapshot_month) AS employment_sk,
       employee_id, snapshot_month,
       if(employment_type = 'Hourly', NULL, twelfth)::DOUBLE AS monthly_salary,
       if(employment_type = 'Hourly', pay_rate, NULL)::DOUBLE AS hourly_rate,
       overtime_hours::DOUBLE AS overtime_hours, pto_hours_used::DOUBLE AS pto_hours_used,
       performance_rating,
       coalesce((
           SELECT s.engagement_score FROM dim_engagement_survey s
           WHERE s.employee_id = p.employee_id AND survey_date <= p.snapshot_month
             AND s.engagement_score IS NOT NULL
           ORDER BY survey_date DESC, survey_id DESC LIMIT 1
       ), 3.5)::DOUBLE AS engagement_score,
       date_diff('month', hire_date, snapshot_month)::INT AS tenure_months,
       p.attrition_flag IS TRUE AS attrition_flag,
       (p.attrition_flag AND performance_rating >= 4) IS TRUE AS regretted_attrition_flag
FROM panel p LEFT JOIN {{latest_pay_rows}} USING (employee_id)
