SELECT employee_id, count(*) AS surveys,
       (max(engagement_score) FILTER (is_latest))::DOUBLE AS latest_score,
       (max(engagement_score - previous_score) FILTER (is_latest))::DOUBLE AS last_change,
       round(
           (90 * regr_slope(engagement_score, survey_date - DATE '2024-01-01'))::DECIMAL(30, 11), 4
       )::DOUBLE AS slope_per_90_days,
       slope_per_90_days < 0 AS is_declining
FROM {{daily_engagement}}
GROUP BY employee_id
HAVING count(*) >= 2
