WITH
-- include: contributors
SELECT user_id, id, created_at, cutoff_date, outcome_end
FROM cohorts JOIN log USING (user_id)
WHERE NOT is_censored AND created_at > cutoff_date AND created_at <= outcome_end
