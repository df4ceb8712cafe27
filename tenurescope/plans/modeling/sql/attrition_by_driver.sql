WITH banded AS (
    SELECT *, len([e FOR e IN [0, 3, 12, 24, 36, 48, 999] IF tenure_months > e]) AS band_no
    FROM {{training_frame}}
), cells AS (
    SELECT attrition_flag, unnest(['job_level', 'dept_tier', 'region', 'tenure_band']) AS driver,
           unnest([job_level, dept_tier, region,
                   ['0-3m', '3-12m', '1-2yr', '2-3yr', '3-4yr', '4+yr'][band_no]]) AS driver_value,
           unnest([0, 0, 0, band_no]) AS fixed_order
    FROM banded
)
SELECT driver, driver_value, count(attrition_flag) AS labelled_rows,
       count(*) FILTER (attrition_flag) AS exits,
       exits / nullif(labelled_rows, 0) AS attrition_rate,
       (row_number() OVER (
           PARTITION BY driver ORDER BY fixed_order, attrition_rate DESC NULLS LAST, driver_value
       ))::INT AS chart_order
FROM cells
WHERE driver_value IS NOT NULL
GROUP BY driver, driver_value, fixed_order
