-- include: csv_cells
, names AS (
    SELECT column_name, count(DISTINCT file_id) AS n_files
    FROM (SELECT file_id, unnest(names) AS column_name FROM headers)
    GROUP BY ALL
), types AS (
    SELECT column_name,
        CASE
            WHEN count(value) = 0 THEN 'empty'
            WHEN bool_and(regexp_full_match(value, '-?[0-9]{1,18}')) THEN 'bigint'
            WHEN bool_and(regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?')) THEN 'double'
            WHEN bool_and(lower(value) IN ('true', 'false')) THEN 'boolean'
            ELSE 'string'
        END AS data_type,
        n_files, count(value) AS n_values,
        (SELECT count(DISTINCT (file_id, line_no)) FROM cells) AS n_rows
    FROM names LEFT JOIN cells USING (column_name)
    GROUP BY column_name, n_files
)
