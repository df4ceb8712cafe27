-- Snapshots of known employees, with each condition of the hazard as 1 or 0.
WITH ratings AS (
    SELECT manager_id, sum(manager_relationship_score) AS points,
           count(manager_relationship_score) AS answers
    FROM dim_engagement_survey JOIN dim_employee USING (employee_id) GROUP BY manager_id
), bands AS (
    SELECT * FROM dim_compensation WHERE is_current
    QUALIFY compensation_id = max(compensation_id) OVER (PARTITION BY employee_id)
)
SELECT employment_sk, attrition_flag, coalesce(points / answers / 5, 0.7) AS manager_quality,
       if(tenure_months < 3, 1, 0) AS tenure_new,
       if(tenure_months BETWEEN 10 AND 14, 1, 0) AS tenure_1yr,
       if(tenure_months BETWEEN 34 AND 50, 1, 0) AS tenure_4yr,
       if(pay_band_max > pay_band_min
          AND 4 * coalesce(hourly_rate, 12 * monthly_salary) < 3 * pay_band_min + pay_band_max,
          1, 0) AS low_band_position,
       if(engagement_score < 2.5, 1, 0) AS very_low_engagement,
       if(engagement_score >= 2.5 AND engagement_score < 3.2, 1, 0) AS low_engagement,
       if(points < 2 * answers, 1, 0) AS poor_manager,
       if(overtime_hours > 15, 1, 0) AS high_overtime,
       if(commute_distance_km > 25, 1, 0) AS long_commute
FROM fact_employment
LEFT JOIN ratings USING (manager_id)
JOIN dim_employee USING (employee_id)
LEFT JOIN bands USING (employee_id)
