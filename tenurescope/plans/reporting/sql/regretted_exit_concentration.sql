WITH teams AS (
    SELECT manager_id,
           count(DISTINCT employee_id) FILTER (attrition_flag AND regretted_attrition_flag)
               AS regretted_exits
    FROM fact_employment WHERE manager_id IN (SELECT employee_id FROM dim_employee)
    GROUP BY manager_id
)
SELECT *, row_number() OVER ranking AS manager_rank, cume_dist() OVER ranking AS manager_share,
       sum(regretted_exits) OVER ranking / nullif(sum(regretted_exits) OVER (), 0)
           AS cumulative_share
FROM teams
WINDOW ranking AS (ORDER BY regretted_exits DESC, manager_id)
