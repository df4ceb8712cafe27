-- Snapshots with their cohort band. An unknown tenure falls in the last.
SELECT * FROM fact_employment
JOIN {{tenure_bands}} ON coalesce(tenure_months, 48) >= low AND coalesce(tenure_months, 48) < high
