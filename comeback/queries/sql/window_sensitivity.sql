WITH
-- include: pull_request_log
, settings AS (SELECT 3 AS n, unnest([30, 90, 180, 365]) * 24 AS hours),
-- include: cohorts
SELECT hours // 24 AS window_days,
    count(*) FILTER (is_censored) AS n_censored,
    count(*) FILTER (is_censored AND label = 1) AS n_censored_returned,
    count(*) FILTER (NOT is_censored AND label = 1) AS n_positive,
    count(*) FILTER (NOT is_censored AND label = 0) AS n_negative,
    n_positive / nullif(n_positive + n_negative, 0) AS positive_share
FROM settings LEFT JOIN cohorts USING (n, hours)
GROUP BY hours
