WITH refs(child_table, child_column, child_key, missing_id) AS (
    SELECT 'dim_employee', unnest(['department_id', 'store_id', 'manager_id']), employee_id,
           unnest([department_id, store_id, manager_id]) FROM dim_employee
    UNION ALL
    SELECT 'dim_compensation', 'employee_id', compensation_id, employee_id FROM dim_compensation
    UNION ALL
    SELECT 'dim_promotion_history', 'employee_id', promotion_id, employee_id
    FROM dim_promotion_history
    UNION ALL
    SELECT 'dim_engagement_survey', 'employee_id', survey_id, employee_id FROM dim_engagement_survey
    UNION ALL
    SELECT 'dim_exit_interview', 'employee_id', exit_id, employee_id FROM dim_exit_interview
    UNION ALL
    SELECT 'fact_employment',
           unnest(['employee_id', 'snapshot_date_id', 'department_id', 'store_id', 'manager_id']),
           employment_sk,
           unnest([employee_id, snapshot_date_id, department_id, store_id, manager_id])
    FROM fact_employment
)
SELECT * FROM refs
WHERE missing_id IS NOT NULL AND CASE child_column
    WHEN 'department_id' THEN missing_id NOT IN (SELECT department_id FROM dim_department)
    WHEN 'store_id' THEN missing_id NOT IN (SELECT store_id FROM dim_store)
    WHEN 'snapshot_date_id' THEN missing_id NOT IN (SELECT date_id FROM dim_date)
    ELSE missing_id NOT IN (SELECT employee_id FROM dim_employee) END
