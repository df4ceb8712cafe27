SELECT * EXCLUDE (compensation_id)
FROM {{latest_profiles}} SEMI JOIN {{understood_requests}} USING (employee_id)
