WITH
-- include: csv_types
, typed AS (
    SELECT column_name, data_type IN ('bigint', 'double') AS is_number,
        CASE data_type
            WHEN 'bigint' THEN value::BIGINT::VARCHAR
            WHEN 'double' THEN (value::DOUBLE + 0)::VARCHAR
            WHEN 'boolean' THEN lower(value)
            ELSE value
        END AS value
    FROM cells JOIN types USING (column_name)
    WHERE value IS NOT NULL
), numbers AS (
    SELECT column_name, avg(x) AS mean, stddev_samp(centred) AS std, min(x) AS min_value,
        quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75,
        max(x) AS max_value
    FROM (
        SELECT column_name, try_cast(value AS DOUBLE) AS x, x - min(x) OVER (PARTITION BY column_name) AS centred
        FROM typed
        WHERE is_number
    )
    GROUP BY ALL
), tops AS (
    SELECT column_name, count(*) OVER (PARTITION BY column_name) AS n_unique,
        if(is_number, NULL, value) AS top_value, if(is_number, NULL, count(*)) AS top_count
    FROM typed
    GROUP BY column_name, is_number, value
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) = 1
)
SELECT column_name, data_type, n_values,
    n_rows - n_values AS n_missing,
    round_even(10000 * n_missing / nullif(n_rows, 0), 0) / 100 AS pct_missing,
    coalesce(n_unique, 0) AS n_unique, mean, std, min_value, q25, q50, q75, max_value, top_value, top_count
FROM types LEFT JOIN numbers USING (column_name) LEFT JOIN tops USING (column_name)
