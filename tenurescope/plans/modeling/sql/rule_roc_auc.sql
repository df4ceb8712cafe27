WITH levels AS (
    SELECT if(grouping(department_name) = 1, 'overall', 'department') AS scope_name,
           department_name, hazard, count(*) FILTER (attrition_flag) AS exits,
           count(*) FILTER (NOT attrition_flag) AS stayers
    FROM {{hazard_scores}}
    JOIN fact_employment USING (employment_sk)
    LEFT JOIN dim_department USING (department_id)
    WHERE attrition_flag IS NOT NULL
    GROUP BY hazard, ROLLUP (department_name)
    UNION ALL SELECT 'overall', NULL, NULL, 0, 0
), beaten AS (
    SELECT *, (
        SELECT sum(b.stayers * if(b.hazard = a.hazard, 0.5, 1)) FROM levels b
        WHERE b.scope_name = a.scope_name AND b.hazard <= a.hazard
          AND b.department_name IS NOT DISTINCT FROM a.department_name
    ) AS stayers_beaten
    FROM levels a
)
SELECT scope_name, department_name, sum(b.exits)::BIGINT AS exits,
       sum(b.stayers)::BIGINT AS stayers,
       sum(b.exits * stayers_beaten) / nullif(sum(b.exits) * sum(b.stayers), 0) AS roc_auc
FROM beaten b
WHERE scope_name = 'overall' OR department_name IS NOT NULL
GROUP BY ALL
