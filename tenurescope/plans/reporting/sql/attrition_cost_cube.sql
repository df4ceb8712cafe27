SELECT grouping(cal_year, department_name, region, job_level)::INT AS rollup_mask,
       cal_year, department_name, region, job_level, count(*) AS exits,
       count(DISTINCT employee_id) AS leavers,
       count(*) FILTER (regretted_attrition_flag) AS regretted_exits,
       coalesce(sum(cost), 0)::DOUBLE AS replacement_cost,
       coalesce(sum(cost) FILTER (regretted_attrition_flag), 0)::DOUBLE AS regretted_cost
FROM {{described_exits}}
GROUP BY CUBE (cal_year, department_name, region, job_level)
HAVING count(*) > 0
