WITH whole AS (
    SELECT count(*) FILTER (label = 0) AS n0, count(*) FILTER (label = 1) AS n1, (count(*) + 4) // 5 AS wanted
    FROM contributor_cohort
), held AS (
    SELECT size0 AS n0, wanted - size0 AS n1, (wanted + 1) // 2 AS wanted
    FROM (
        SELECT wanted, wanted * n0 % nullif(n0 + n1, 0) AS rest0, wanted * n1 % nullif(n0 + n1, 0) AS rest1,
            coalesce(wanted * n0 // nullif(n0 + n1, 0) + (rest0 > 0 AND rest0 >= rest1)::INTEGER, 0) AS size0
        FROM whole
    )
), test AS (
    SELECT size0 AS n0, wanted - size0 AS n1
    FROM (
        SELECT wanted, wanted * n0 % nullif(n0 + n1, 0) AS rest0, wanted * n1 % nullif(n0 + n1, 0) AS rest1,
            coalesce(wanted * n0 // nullif(n0 + n1, 0) + (rest0 > 0 AND rest0 >= rest1)::INTEGER, 0) AS size0
        FROM held
    )
), parts AS (
    SELECT unnest(['train', 'final_train']) AS subset, 1 AS sign, n0, n1 FROM whole
    UNION ALL
    SELECT unnest(['train', 'validation']), unnest([-1, 1]), n0, n1 FROM held
    UNION ALL
    SELECT unnest(['validation', 'final_train', 'test']), unnest([-1, -1, 1]), n0, n1 FROM test
)
SELECT subset, sum(sign * (n0 + n1))::BIGINT AS n_rows, sum(sign * n0)::BIGINT AS n_negative,
    sum(sign * n1)::BIGINT AS n_positive, n_negative / nullif(n_positive, 0) AS class_ratio
FROM parts
GROUP BY subset
