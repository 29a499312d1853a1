WITH
-- include: contributors
SELECT user_id, label, coalesce(n_returns, 0) AS n_returns, first_return_at FROM cohorts WHERE NOT is_censored
