SELECT s.job_level, region, gender, count(*) AS staff,
       round(quantile_cont(pay_band_position, 0.25), 4) AS position_p25,
       round(quantile_cont(pay_band_position, 0.5), 4) AS position_median,
       round(quantile_cont(pay_band_position, 0.75), 4) AS position_p75,
       count(*) FILTER (pay_band_position < 0.25) AS low_in_band,
       count(*) FILTER (flag_no_raise_1yr = 1) AS no_raise_1yr
FROM {{current_staff}} s JOIN dim_employee USING (employee_id)
WHERE pay_band_position IS NOT NULL
GROUP BY ALL
