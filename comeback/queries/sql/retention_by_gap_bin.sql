WITH
-- include: contributors
, points AS (SELECT ln(1 + avg_days_between_prs) AS x, label FROM dataset),
-- include: twenty_bins
SELECT *, n_positive / nullif(n_authors, 0) AS positive_share FROM bins WHERE lower_edge IS NOT NULL
