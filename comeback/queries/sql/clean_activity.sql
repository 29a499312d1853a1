WITH
-- include: column_verdicts
, times AS (
    SELECT row_no,
        max(parsed) FILTER (column_name = 'created_at') AS created_at,
        max(parsed) FILTER (column_name = 'merged_at') AS merged_at
    FROM time_cells
    WHERE dropped_by IS NULL
    GROUP BY row_no
    HAVING count(parsed) = count(value)
)
SELECT id, user_id, user_login, times.created_at, times.merged_at, author_association,
    coalesce(title, 'no_title') AS title, coalesce(body, 'no_description') AS body,
    (SELECT count(*) FROM verdicts WHERE dropped_by IS NULL)::INTEGER AS n_columns
FROM raw_rows JOIN times USING (row_no)
