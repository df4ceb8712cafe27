WITH judged AS (
    SELECT attrition_flag AS actual, risk_tier = 'High' AS predicted
    FROM {{watched_snapshots}} JOIN fact_employment USING (employment_sk)
    WHERE attrition_flag IS NOT NULL
), counts AS (
    SELECT report_row, (SELECT count(*) FROM judged WHERE actual = class) AS support,
           (SELECT count(*) FROM judged WHERE actual = class AND predicted) AS flagged,
           (SELECT count(*) FROM judged WHERE actual = class AND predicted = class) AS correct,
           (SELECT count(*) FROM judged WHERE predicted = class) AS claimed
    FROM (VALUES ('Stayed', false), ('Exited', true)) classes(report_row, class)
), scores AS (
    SELECT *, coalesce(correct / nullif(claimed, 0), 0) AS p,
           coalesce(correct / nullif(support, 0), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f,
           coalesce(support / nullif(sum(support) OVER (), 0), 0) AS w
    FROM counts
), lines AS (
    SELECT report_row, support, flagged, p, r, f FROM scores
    UNION ALL SELECT 'macro avg', sum(support), sum(flagged), avg(p), avg(r), avg(f) FROM scores
    UNION ALL
    SELECT 'weighted avg', sum(support), sum(flagged), sum(w * p), sum(w * r), sum(w * f)
    FROM scores
    UNION ALL
    SELECT 'accuracy', sum(support), sum(flagged), sum(w * r), sum(w * r), sum(w * r) FROM scores
)
SELECT report_row, support::BIGINT AS support, (support - flagged)::BIGINT AS predicted_stayed,
       flagged::BIGINT AS predicted_exited, p AS precision_score, r AS recall_score, f AS f1_score
FROM lines
