-- include: pull_request_log
, settings AS (SELECT unnest([2, 3, 4, 5, 10]) AS n, 180 * 24 AS hours),
-- include: cohorts
