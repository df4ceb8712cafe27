SELECT job_level, count(*) AS total_exits,
       round(avg(annual_pay)::DECIMAL(30, 8))::DOUBLE AS avg_annual_salary,
       round((avg(annual_pay) * factor)::DECIMAL(30, 8))::DOUBLE AS avg_replacement_cost,
       round(sum(cost))::DOUBLE AS total_replacement_cost
FROM {{costed_snapshots}}
WHERE attrition_flag
GROUP BY job_level, factor
ORDER BY total_replacement_cost DESC NULLS FIRST, job_level NULLS FIRST
