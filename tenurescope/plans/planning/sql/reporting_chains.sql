WITH ends AS (
    SELECT *, list_position(path, next_up) AS loop_start FROM {{reporting_paths}}
    QUALIFY steps = max(steps) OVER (PARTITION BY employee_id)
)
SELECT employee_id,
       CASE WHEN next_up IS NULL THEN 'rooted' WHEN loop_start IS NULL THEN 'dangling'
            WHEN loop_start = 1 THEN 'in_loop' ELSE 'under_loop' END AS chain_status,
       coalesce(list_min(path[loop_start:]), reached) AS top_id,
       coalesce(loop_start - 1, steps)::INT AS chain_depth
FROM ends
