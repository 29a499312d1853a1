-- Needs `log`. The cohort of the first three rows and a window of 180 days.
settings AS (SELECT 3 AS n, 180 * 24 AS hours),
-- include: cohorts
