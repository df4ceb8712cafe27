SELECT band AS tenure_band, count(*) AS total_exits,
       count(*) FILTER (regretted_attrition_flag) AS regretted_exits,
       round(avg(engagement_score)::DECIMAL(30, 12), 2)::DOUBLE AS avg_engagement_at_exit,
       round(avg(performance_rating)::DECIMAL(30, 12), 2)::DOUBLE AS avg_performance_at_exit
FROM {{banded_snapshots}}
WHERE attrition_flag
GROUP BY band_no, band
ORDER BY band_no
