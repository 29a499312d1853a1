WITH
-- include: candidate_cohorts
SELECT n, user_id, frac_merged, author_association, avg_days_between_prs, days_to_reach_nth_pr, label
FROM cohorts
WHERE NOT is_censored
