WITH
-- include: contributors
SELECT strftime(timezone('UTC', cutoff_date), '%Y-%m') AS cutoff_month, author_association,
    count(*) AS n_authors, sum(label)::BIGINT AS n_positive, avg(label) AS positive_share
FROM cohorts
WHERE NOT is_censored
GROUP BY ALL
