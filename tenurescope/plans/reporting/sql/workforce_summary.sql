SELECT (SELECT count(*) FROM dim_employee) AS employees,
       (SELECT count(*) FROM fact_employment) AS fact_rows,
       count(*) AS exits,
       count(*) / (SELECT nullif(count(*), 0) FROM dim_employee) AS exits_per_employee,
       count(*) FILTER (regretted_exit) AS regretted_exits,
       avg(regretted_exit::INT) AS regretted_share
FROM dim_exit_interview
