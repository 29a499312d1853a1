WITH
-- include: contributors
SELECT user_id, (epoch_us(first_return_at) - epoch_us(cutoff_date)) // 86400000000 AS days_to_return
FROM cohorts
WHERE NOT is_censored AND label = 1
