-- Each request once, with the number and the action that it asks for.
SELECT DISTINCT request_id, requested_at,
       (trim(employee_ref, ' ') SIMILAR TO '[+-]?\d+'
        AND employee_ref SIMILAR TO '.*[1-9].*') IS TRUE AS has_id,
       if(has_id, TRY_CAST(employee_ref AS BIGINT), NULL) AS employee_id,
       if(action_name IN ('retention', 'summary', 'exit'), action_name, 'explain') AS report_action
FROM report_requests
