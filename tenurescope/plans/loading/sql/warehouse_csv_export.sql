WITH cells AS (
    SELECT 'dim_date' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_date)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'dim_department', * FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_department)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'dim_store', * FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_store)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'dim_employee', * FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_employee)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'dim_compensation', * FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_compensation)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'dim_promotion_history', *
        FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_promotion_history)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'dim_engagement_survey', *
        FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_engagement_survey)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'dim_exit_interview', *
        FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_exit_interview)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'fact_employment', * FROM (SELECT COLUMNS(*)::VARCHAR FROM fact_employment)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT c.table_name AS source_table, c.column_name AS source_column,
       count(v.column_name) AS row_count,
       row_count - count(nullif(cell, '')) AS null_count,
       count(DISTINCT nullif(cell, '')) AS distinct_count,
       CASE WHEN data_type = 'VARCHAR' THEN coalesce(sum(length(cell)), 0)::BIGINT END
           AS total_chars
FROM information_schema.columns c
LEFT JOIN cells v USING (table_name, column_name)
WHERE c.table_name SIMILAR TO '(dim|fact)_.*'
GROUP BY c.table_name, c.column_name, data_type
