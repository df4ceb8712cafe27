SELECT 'vw_high_risk_employees' AS view_name, count(*) AS row_count, 30 AS column_count,
       NULL::BIGINT AS exit_total
FROM {{vw_high_risk_employees}}
UNION ALL SELECT 'vw_monthly_attrition_by_dept', count(*), 12, coalesce(sum(exits), 0)::BIGINT
FROM {{vw_monthly_attrition_by_dept}}
UNION ALL SELECT 'vw_regretted_attrition', count(*), 10, coalesce(sum(total_exits), 0)::BIGINT
FROM {{vw_regretted_attrition}}
UNION ALL SELECT 'vw_cost_of_attrition', count(*), 10, coalesce(sum(total_exits), 0)::BIGINT
FROM {{vw_cost_of_attrition}}
UNION ALL SELECT 'vw_tenure_cohort', count(*), 8, coalesce(sum(total_exits), 0)::BIGINT
FROM {{vw_tenure_cohort}}
UNION ALL SELECT 'vw_manager_clustering', count(*), 10, coalesce(sum(team_exits), 0)::BIGINT
FROM {{vw_manager_clustering}}
