WITH
-- include: raw_cells
SELECT column_name, n_rows, n_missing, pct_missing, 100 * n_missing > 95 * n_rows AS is_sparse
FROM raw_columns
WHERE n_rows > 0
