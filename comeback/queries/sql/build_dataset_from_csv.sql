WITH
-- include: loaded_exports
, log AS (
    SELECT user_id, author_association,
        try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') AS created_at,
        merged_at,
        (id IS NOT NULL, id, merged_at IS NOT NULL, author_association IS NOT NULL, author_association) AS tie_break
    FROM loaded
    WHERE list_bool_and([
        text IS NULL OR (
            strftime(try_strptime(text, '%Y-%m-%dT%H:%M:%SZ'), '%Y-%m-%dT%H:%M:%SZ') IS NOT DISTINCT FROM text
            AND text >= '0001'
        )
        FOR text IN [loaded.created_at, loaded.merged_at]
    ])
),
-- include: default_cohort
SELECT * FROM dataset
