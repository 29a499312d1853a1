WITH
-- include: contributors
SELECT user_id, cutoff_date, outcome_end, horizon, is_censored FROM cohorts
