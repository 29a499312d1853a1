WITH
-- include: candidate_cohorts
SELECT n,
    (SELECT count(*) FROM log WHERE user_id IS NULL OR created_at IS NULL) AS n_ignored_rows,
    (SELECT count(DISTINCT user_id) FROM ranked) AS n_authors,
    (SELECT count(DISTINCT user_id) FROM ranked WHERE n_prs < n) AS n_too_few,
    count(*) FILTER (is_censored) AS n_censored,
    count(*) FILTER (NOT is_censored AND label = 1) AS n_positive,
    count(*) FILTER (NOT is_censored AND label = 0) AS n_negative,
    n_positive / nullif(n_positive + n_negative, 0) AS positive_share
FROM settings LEFT JOIN cohorts USING (n, hours)
GROUP BY n
