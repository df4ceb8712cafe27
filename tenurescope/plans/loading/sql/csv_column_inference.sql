WITH records AS {{export_fields}}, headers AS (
    SELECT target_table, file_name, len(fields) AS width,
           lower(unnest(fields)) AS source_column, generate_subscripts(fields, 1) AS place
    FROM records WHERE line_no = 1
), cells AS (
    SELECT h.target_table, source_column, r.fields[place] AS raw
    FROM headers h
    LEFT JOIN records r ON r.file_name = h.file_name AND r.line_no <> 1 AND len(r.fields) = width
)
SELECT target_table, source_column,
       CASE WHEN source_column IN ('full_date', 'dob', 'hire_date', 'effective_date', 'end_date',
                                   'survey_date', 'exit_date') THEN 'date'
            WHEN bool_and(lower(raw) IN ('true', 'false')) THEN 'boolean'
            ELSE 'other' END AS inferred_kind,
       count(raw) AS filled,
       if(inferred_kind = 'date', count(raw) FILTER (
           raw NOT SIMILAR TO '\d{4}-\d\d-\d\d' OR raw < '0001' OR TRY_CAST(raw AS DATE) IS NULL
       ), 0) AS bad_dates,
       if(inferred_kind = 'boolean', count(*) FILTER (lower(raw) = 'true'), 0) AS true_values
FROM cells
GROUP BY target_table, source_column
