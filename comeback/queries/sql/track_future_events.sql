WITH
-- include: contributors
SELECT user_id, id, created_at, cutoff_date, outcome_end,
    created_at > cutoff_date AND created_at <= outcome_end AS is_return
FROM cohorts JOIN ranked USING (user_id)
WHERE NOT is_censored AND pr_rank > n
