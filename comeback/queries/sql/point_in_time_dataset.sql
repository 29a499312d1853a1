WITH
-- include: contributors
SELECT user_id, count(*) FILTER (merged_at <= cutoff_date) / 3 AS frac_merged,
    count(*) FILTER (merged_at > cutoff_date) AS n_late_merges,
    cohorts.author_association, avg_days_between_prs, days_to_reach_nth_pr, label
FROM cohorts JOIN ranked USING (user_id)
WHERE NOT is_censored AND pr_rank <= 3
GROUP BY ALL
