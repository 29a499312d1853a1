numbers AS (
    UNPIVOT (SELECT COLUMNS(* EXCLUDE author_association)::DOUBLE FROM contributor_cohort)
    ON COLUMNS(*) INTO NAME item VALUE x
), described AS (
    SELECT item, count(x)::DOUBLE AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
        quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max
    FROM (SELECT column_name AS item FROM (DESCRIBE contributor_cohort) WHERE column_type != 'VARCHAR')
        LEFT JOIN numbers USING (item)
    GROUP BY ALL
)
