WITH
-- include: csv_types
SELECT column_name, data_type, n_files, n_values FROM types
