SELECT employee_id, snapshot_month, feed_id, overtime_hours::DOUBLE AS overtime_hours,
       pto_hours_used::DOUBLE AS pto_hours_used, performance_rating, attrition_flag
FROM {{latest_feed_measures}}
