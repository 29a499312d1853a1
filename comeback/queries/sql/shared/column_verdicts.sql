-- include: raw_cells
, verdicts AS (
    SELECT column_name,
        n_present = 0 AS is_empty,
        contains(lower(column_name), 'url') AS is_url,
        n_unique + (n_missing > 0)::INTEGER = 1 AS is_constant,
        100 * n_missing > 95 * n_rows AS is_sparse,
        contains(lower(column_name), '_at') AS is_time,
        contains(lower(column_name), 'login') AS is_login,
        CASE
            WHEN column_name IN (
                'id', 'user_id', 'user_login', 'created_at', 'merged_at', 'author_association', 'title', 'body'
            ) THEN NULL
            WHEN is_empty THEN 'empty' WHEN is_url THEN 'url'
            WHEN is_constant THEN 'constant' WHEN is_sparse THEN 'sparse'
        END AS dropped_by
    FROM raw_columns
), time_cells AS (
    SELECT row_no, column_name, dropped_by, value,
        try_strptime(value, '%Y-%m-%dT%H:%M:%SZ') AS lenient,
        if(strftime(lenient, '%Y-%m-%dT%H:%M:%SZ') = value AND year(lenient) > 0, timezone('UTC', lenient), NULL)
            AS parsed
    FROM cells JOIN verdicts USING (column_name)
    WHERE is_time
)
