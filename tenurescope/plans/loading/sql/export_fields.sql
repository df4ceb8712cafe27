-- Every exported record with its unquoted fields; an empty field is null.
SELECT *,
       [nullif(CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
        FOR f IN regexp_extract_all(csv_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
FROM csv_records
