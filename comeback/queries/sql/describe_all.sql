WITH
-- include: raw_cells
, numbers AS (
    SELECT column_name, avg(x) AS mean, stddev_samp(centred) AS std, min(x) AS min_value,
        quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75,
        max(x) AS max_value
    FROM (
        -- Centring keeps the deviation of large, close ids accurate.
        SELECT column_name, try_cast(value AS DOUBLE) AS x, x - min(x) OVER (PARTITION BY column_name) AS centred
        FROM cells
        WHERE data_type IN ('bigint', 'double')
    )
    GROUP BY ALL
), tops AS (
    SELECT column_name, value AS top_value, count(*) AS top_count
    FROM cells
    WHERE data_type IN ('string', 'boolean') AND value IS NOT NULL
    GROUP BY column_name, value
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY top_count DESC, value) = 1
)
SELECT column_name, n_present AS n_values, mean, std, min_value, q25, q50, q75, max_value,
    if(data_type IN ('string', 'boolean'), n_unique, NULL) AS n_unique, top_value, top_count
FROM raw_columns LEFT JOIN numbers USING (column_name) LEFT JOIN tops USING (column_name)
