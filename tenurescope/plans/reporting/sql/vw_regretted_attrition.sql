SELECT department_name, dept_tier, region, job_level, fiscal_quarter, cal_year,
       count(*) AS total_exits, count(*) FILTER (regretted_attrition_flag) AS regretted_exits,
       count(*) FILTER (NOT regretted_attrition_flag) AS non_regretted_exits,
       (2000 * regretted_exits + total_exits) // (2 * total_exits) / 10 AS regretted_pct
FROM {{described_exits}}
GROUP BY 1, 2, 3, 4, 5, 6
