SELECT department_name,
       (row_number() OVER (
           PARTITION BY department_name ORDER BY exit_date DESC NULLS FIRST, exit_id
       ))::INT AS comment_rank,
       exit_id, exit_date, exit_interview_text
FROM dim_exit_interview
JOIN dim_employee USING (employee_id)
JOIN dim_department USING (department_id)
WHERE exit_interview_text IS NOT NULL
QUALIFY comment_rank <= 20
