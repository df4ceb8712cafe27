SELECT job_level, employment_type, department_name, region, cal_year, fiscal_quarter,
       count(*) AS total_exits, round(avg(annual_pay)::DECIMAL(30, 8))::DOUBLE AS avg_annual_salary,
       round(sum(cost))::DOUBLE AS total_replacement_cost, factor::DOUBLE AS replacement_cost_factor
FROM {{described_exits}}
GROUP BY ALL
