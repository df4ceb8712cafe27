-- The size and the exits of each of the nine tables and six views.
SELECT view_name AS object_name, 'view' AS object_kind, column_count, row_count, exit_total
FROM {{publish_reporting_views}}
UNION ALL SELECT 'dim_date', 'table', 6, count(*), NULL FROM dim_date
UNION ALL SELECT 'dim_department', 'table', 3, count(*), NULL FROM dim_department
UNION ALL SELECT 'dim_store', 'table', 5, count(*), NULL FROM dim_store
UNION ALL SELECT 'dim_employee', 'table', 11, count(*), NULL FROM dim_employee
UNION ALL SELECT 'dim_compensation', 'table', 8, count(*), NULL FROM dim_compensation
UNION ALL SELECT 'dim_promotion_history', 'table', 6, count(*), NULL FROM dim_promotion_history
UNION ALL SELECT 'dim_engagement_survey', 'table', 7, count(*), NULL FROM dim_engagement_survey
UNION ALL SELECT 'dim_exit_interview', 'table', 7, count(*), NULL FROM dim_exit_interview
UNION ALL SELECT 'fact_employment', 'table', 17, count(*), count(*) FILTER (attrition_flag)
FROM fact_employment
