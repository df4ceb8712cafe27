SELECT count(*) AS row_count, count(*) FILTER (NOT attrition_flag) AS stayed_rows,
       count(*) FILTER (attrition_flag) AS exited_rows, avg(attrition_flag::INT) AS exit_rate,
       count(*) FILTER (regretted_attrition_flag) AS regretted_rows,
       avg(regretted_attrition_flag::INT) AS regretted_share
FROM {{training_frame}}
