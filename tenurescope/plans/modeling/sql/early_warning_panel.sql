WITH kept AS MATERIALIZED (
    SELECT f.*, snapshot_month
    FROM fact_employment f JOIN {{fact_truncate_rekey}} USING (employment_sk)
), scores AS MATERIALIZED (
    SELECT employee_id, survey_date, arg_max(engagement_score, survey_id) AS score
    FROM dim_engagement_survey WHERE engagement_score IS NOT NULL GROUP BY ALL
)
SELECT employee_id, snapshot_month, employment_sk,
       (SELECT k.snapshot_month - max(effective_date) FROM dim_promotion_history p
        WHERE p.employee_id = k.employee_id AND effective_date <= k.snapshot_month)::INT
           AS days_in_level,
       (SELECT list(score ORDER BY survey_date)[-1] - list(score ORDER BY survey_date)[-2]
        FROM scores s
        WHERE s.employee_id = k.employee_id AND survey_date <= k.snapshot_month)::DOUBLE
           AS engagement_change,
       (SELECT avg(o.overtime_hours) FROM kept o
        WHERE o.employee_id = k.employee_id
          AND date_diff('month', o.snapshot_month, k.snapshot_month) BETWEEN 0 AND 2)
           AS overtime_3m,
       if(manager_id IS NULL, NULL, count(*) OVER (PARTITION BY manager_id, snapshot_month))
           AS span_of_control,
       if(manager_id IS NULL, NULL, (
           SELECT count(*) FROM kept o
           WHERE o.manager_id = k.manager_id AND o.attrition_flag
             AND date_diff('month', o.snapshot_month, k.snapshot_month) BETWEEN 0 AND 11))
           AS team_exits_12m,
       if(date_diff('month', snapshot_month, (SELECT max(full_date) FROM dim_date)) < 3,
          NULL, EXISTS (
           FROM kept o
           WHERE o.employee_id = k.employee_id AND o.attrition_flag
             AND date_diff('month', k.snapshot_month, o.snapshot_month) BETWEEN 1 AND 3))
           AS exits_within_3m
FROM kept k
QUALIFY attrition_flag IS NOT TRUE
