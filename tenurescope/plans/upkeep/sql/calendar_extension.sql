WITH ends AS (SELECT max(full_date) AS last_month, max(date_id) AS last_id FROM dim_date),
steps AS (
    SELECT *, unnest(generate_series(
        1, date_diff('month', last_month, (SELECT max(effective_date) FROM hr_feed))
    )) AS step FROM ends
)
SELECT last_id + step AS date_id, (last_month + to_months(step::INT))::DATE AS full_date,
       year(full_date)::INT AS cal_year, month(full_date)::INT AS cal_month,
       strftime(full_date, '%b') AS month_name,
       'Q' || quarter(full_date) || ' ' || cal_year AS fiscal_quarter
FROM steps
