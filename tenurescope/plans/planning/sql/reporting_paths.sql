-- Every employee paired with themselves and with each person above them, and the path between.
WITH RECURSIVE walk AS (
    SELECT employee_id, employee_id AS reached, manager_id AS next_up, [employee_id] AS path
    FROM dim_employee
    UNION ALL
    SELECT w.employee_id, m.employee_id, m.manager_id, list_append(path, m.employee_id)
    FROM walk w JOIN dim_employee m ON m.employee_id = w.next_up
    WHERE NOT list_contains(path, m.employee_id)
)
SELECT *, (len(path) - 1)::INT AS steps FROM walk
