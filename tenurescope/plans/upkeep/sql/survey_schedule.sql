WITH due AS (
    SELECT employee_id, hire_date,
           unnest(range(hire_date + 90, DATE '2026-04-01', INTERVAL 90 DAY))::DATE AS due_date
    FROM dim_employee
)
SELECT d.employee_id, ((due_date - hire_date) // 90 - 1)::INT AS wave, due_date,
       count(survey_id) AS responses, min(survey_date) AS first_response_date
FROM due d
LEFT JOIN dim_engagement_survey s
    ON s.employee_id = d.employee_id AND survey_date BETWEEN due_date AND due_date + 89
GROUP BY ALL
