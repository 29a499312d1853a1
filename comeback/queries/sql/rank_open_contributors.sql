WITH RECURSIVE
-- include: contributors
, people AS (FROM cohorts WHERE is_censored),
-- include: model_scores
SELECT model_name, user_id, probability,
    row_number() OVER (PARTITION BY model_name ORDER BY round(log_odds, 9) DESC, user_id) AS position
FROM scores
