WITH
-- include: contributors
SELECT user_id, n_obs_prs, frac_merged, author_association, avg_days_between_prs, days_to_reach_nth_pr,
    first_pr_date, cutoff_date AS last_obs_pr_date
FROM cohorts
