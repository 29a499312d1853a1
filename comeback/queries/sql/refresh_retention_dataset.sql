WITH
-- include: deliveries
, before AS (
WITH log AS (
    SELECT *, id AS tie_break FROM pull_requests
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, fetched_at DESC) = 1
),
-- include: default_cohort
SELECT * FROM dataset
), after AS (
WITH log AS (SELECT *, id AS tie_break FROM newest),
-- include: default_cohort
SELECT * FROM dataset
)
SELECT user_id, after.* EXCLUDE (user_id),
    CASE
        WHEN before.user_id IS NULL THEN 'inserted' WHEN after.user_id IS NULL THEN 'deleted'
        WHEN before IS DISTINCT FROM after THEN 'updated' ELSE 'kept'
    END AS change_type
FROM before FULL JOIN after USING (user_id)
