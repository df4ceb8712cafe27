SELECT * FROM {{prepared_rows}} WHERE label IS NOT NULL
