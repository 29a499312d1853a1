WITH
-- include: raw_cells
SELECT place::INTEGER AS position, column_name, data_type, n_present, n_rows FROM raw_columns
