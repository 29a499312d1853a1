-- One row per cell of the raw table, null where it is missing, and one row per column.
raw_types AS (
    SELECT row_number() OVER () AS place, column_name, replace(lower(column_type), 'varchar', 'string') AS data_type
    FROM (DESCRIBE pr_raw)
), raw_rows AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, * FROM pr_raw
), cells AS (
    SELECT row_no, column_name, data_type,
        CASE WHEN data_type != 'double' THEN text WHEN NOT isnan(text::DOUBLE) THEN (text::DOUBLE + 0)::VARCHAR END
            AS value
    FROM (SELECT row_no, COLUMNS(* EXCLUDE row_no)::VARCHAR FROM raw_rows)
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
        JOIN raw_types USING (column_name)
), raw_columns AS (
    SELECT place, column_name, data_type,
        count(row_no) AS n_rows,
        count(value) AS n_present,
        n_rows - n_present AS n_missing,
        count(DISTINCT value) AS n_unique,
        round_even(10000 * n_missing / nullif(n_rows, 0), 0) / 100 AS pct_missing
    FROM raw_types LEFT JOIN cells USING (column_name, data_type)
    GROUP BY place, column_name, data_type
)
