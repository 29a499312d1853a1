WITH
-- include: cohort_description
SELECT item AS column_name, count::BIGINT AS n_values, mean, std, min AS min_value, q25, q50, q75, max AS max_value
FROM described
