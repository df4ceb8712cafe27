SELECT employee_id, full_name, store_id, manager_id, performance_rating, risk_flag_count, risk_tier,
       cost::DOUBLE AS replacement_cost,
       row_number() OVER (
           PARTITION BY store_id ORDER BY risk_flag_count DESC, cost DESC NULLS LAST, employee_id
       ) AS store_rank
FROM {{current_staff}}
WHERE performance_rating >= 4 AND risk_tier IN ('High', 'Medium')
