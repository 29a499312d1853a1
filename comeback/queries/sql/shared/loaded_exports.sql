-- include: csv_cells
, loaded AS (
    SELECT file_id,
        try_cast(regexp_extract(max(value) FILTER (column_name = 'id'), '^(\d+)(\.0)?$', 1) AS BIGINT) AS id,
        try_cast(regexp_extract(max(value) FILTER (column_name = 'user.id'), '^(\d+)(\.0)?$', 1) AS BIGINT)
            AS user_id,
        max(value) FILTER (column_name = 'user.login') AS user_login,
        max(value) FILTER (column_name = 'created_at') AS created_at,
        max(value) FILTER (column_name = 'merged_at') AS merged_at,
        max(value) FILTER (column_name = 'author_association') AS author_association,
        max(value) FILTER (column_name = 'title') AS title,
        max(value) FILTER (column_name = 'body') AS body
    FROM cells
    WHERE file_id IN (
        SELECT file_id FROM headers
        WHERE list_has_all(
            names, ['id', 'user.id', 'user.login', 'created_at', 'merged_at', 'author_association', 'title', 'body']
        )
    )
    GROUP BY file_id, line_no
)
