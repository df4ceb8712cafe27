WITH exits AS (
    SELECT * FROM fact_employment JOIN dim_date ON date_id = snapshot_date_id
    WHERE attrition_flag AND employee_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY full_date, employment_sk DESC) = 1
), interviews AS (
    SELECT * FROM dim_exit_interview WHERE employee_id IS NOT NULL
    QUALIFY exit_id = max(exit_id) OVER (PARTITION BY employee_id)
)
SELECT employee_id, full_date AS exit_month, regretted_attrition_flag AS fact_regretted,
       exit_date AS interview_date, regretted_exit AS interview_regretted, exit_reason_category,
       CASE WHEN exit_id IS NULL THEN 'no_interview'
            WHEN full_date IS NULL THEN 'no_exit'
            WHEN last_day(exit_date) IS DISTINCT FROM last_day(full_date) THEN 'date_differs'
            WHEN (fact_regretted IS TRUE) <> (regretted_exit IS TRUE) THEN 'regret_differs'
            ELSE 'agreed' END AS finding
FROM exits FULL JOIN interviews USING (employee_id)
