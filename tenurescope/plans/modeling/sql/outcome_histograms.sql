WITH cells AS (
    SELECT unnest(['engagement_score', 'overtime_hours']) AS measure_name,
           if(attrition_flag, 'Exited', 'Stayed') AS outcome,
           unnest([engagement_score, overtime_hours])::DECIMAL(20, 2) AS x
    FROM {{training_frame}} WHERE attrition_flag IS NOT NULL
), ranges AS (
    SELECT measure_name, outcome, if(min(x) = max(x), min(x) - 0.5, min(x)) AS low,
           if(min(x) = max(x), 1, max(x) - min(x)) * 0.05 AS width
    FROM cells WHERE x IS NOT NULL GROUP BY ALL
), bins AS (
    SELECT *, low + width * (bin_no - 1) AS bin_low, low + width * bin_no AS bin_high
    FROM (SELECT *, unnest(generate_series(1, 20))::INT AS bin_no FROM ranges)
)
SELECT measure_name, outcome, bin_no, b.bin_low::DOUBLE AS bin_low, b.bin_high::DOUBLE AS bin_high,
       count(*) FILTER (x >= b.bin_low AND (x < b.bin_high OR bin_no = 20)) AS row_count
FROM bins b JOIN cells USING (measure_name, outcome)
GROUP BY ALL
