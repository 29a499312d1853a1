WITH
-- include: contributors
SELECT user_id, frac_merged, author_association, avg_days_between_prs, days_to_reach_nth_pr,
    if(is_censored, NULL, label) AS label
FROM cohorts
