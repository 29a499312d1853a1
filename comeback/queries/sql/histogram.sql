WITH points AS (SELECT avg_days_between_prs AS x, label FROM contributor_cohort),
-- include: twenty_bins
SELECT bin, lower_edge, upper_edge, n_authors AS n_rows FROM bins
