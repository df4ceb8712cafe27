SELECT snapshot_month, fiscal_quarter, department_name, dept_tier, headcount, exits,
       attrition_rate_pct
FROM {{vw_monthly_attrition_by_dept}}
ORDER BY snapshot_month, attrition_rate_pct DESC NULLS FIRST, department_name
