WITH
-- include: raw_cells
SELECT column_name, data_type, n_present, n_missing, pct_missing, n_unique,
    row_number() OVER (ORDER BY n_missing DESC, column_name)::INTEGER AS position
FROM raw_columns
