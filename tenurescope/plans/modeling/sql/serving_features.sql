SELECT employee_id, r.* EXCLUDE (compensation_id, label)
FROM {{prepared_rows}} r JOIN {{latest_profiles}} USING (employment_sk, compensation_id)
