WITH dated AS (
    SELECT m.* EXCLUDE (employment_sk, compensation_id, label), full_date AS snapshot_month
    FROM {{feature_matrix}} m
    JOIN fact_employment USING (employment_sk) JOIN dim_date ON date_id = snapshot_date_id
), cells AS MATERIALIZED (
    SELECT *, snapshot_month < DATE '2025-01-01' AS is_baseline
    FROM (UNPIVOT dated ON COLUMNS(* EXCLUDE (snapshot_month)) INTO NAME feature_name VALUE cell)
), ranked AS (
    SELECT feature_name, cell, row_number() OVER (PARTITION BY feature_name ORDER BY cell) AS place,
           count(*) OVER (PARTITION BY feature_name) AS n
    FROM cells WHERE is_baseline
), deciles AS (
    SELECT feature_name, n, list(DISTINCT cell) AS cuts
    FROM ranked WHERE place IN [(k * n + 9) // 10 FOR k IN range(1, 10)] GROUP BY ALL
), counts AS MATERIALIZED (
    SELECT feature_name, snapshot_month, is_baseline, n, bin, count(*) AS members
    FROM (
        SELECT *, if(suffix(feature_name, '_encoded'), cell, len([c FOR c IN cuts IF c < cell]))
                   AS bin
        FROM cells JOIN deciles USING (feature_name))
    GROUP BY ALL
), months AS (
    SELECT feature_name, snapshot_month, sum(members)::BIGINT AS month_rows FROM counts GROUP BY ALL
), bins AS (
    SELECT feature_name, bin, greatest(sum(members) FILTER (is_baseline) / max(n), 0.0001) AS q
    FROM counts GROUP BY ALL
), shares AS (
    SELECT *, greatest(members / month_rows, 0.0001) AS p
    FROM months JOIN bins USING (feature_name)
    LEFT JOIN counts USING (feature_name, snapshot_month, bin)
)
SELECT feature_name, snapshot_month, month_rows, sum((p - q) * ln(p / q)) AS stability_index,
       stability_index > 0.25 AS has_drifted
FROM shares
GROUP BY feature_name, snapshot_month, month_rows
