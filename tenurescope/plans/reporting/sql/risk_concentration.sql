WITH memberships AS (
    SELECT unnest(['department', 'store', 'manager']) AS unit_kind,
           unnest([department_id, store_id, manager_id]) AS unit_id,
           risk_tier = 'High' AS is_high, cost
    FROM {{current_staff}}
)
SELECT unit_kind, unit_id, count(*) AS staff, count(*) FILTER (is_high) AS high_risk,
       high_risk / staff AS high_risk_rate,
       high_risk / nullif(sum(high_risk) OVER (PARTITION BY unit_kind), 0) AS share_of_high_risk,
       coalesce(sum(cost) FILTER (is_high), 0)::DOUBLE AS cost_at_risk
FROM memberships
GROUP BY unit_kind, unit_id
