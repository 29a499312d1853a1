SELECT * EXCLUDE (n_obs_prs) REPLACE (ln(1 + avg_days_between_prs) AS avg_days_between_prs)
FROM contributor_cohort
