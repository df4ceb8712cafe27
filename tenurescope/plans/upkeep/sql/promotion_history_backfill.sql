SELECT (SELECT coalesce(max(promotion_id), 0) FROM dim_promotion_history)
           + row_number() OVER (ORDER BY employee_id) AS promotion_id,
       employee_id, hire_date AS effective_date, NULL::DATE AS end_date, job_level,
       true AS is_current
FROM dim_employee ANTI JOIN dim_promotion_history USING (employee_id)
