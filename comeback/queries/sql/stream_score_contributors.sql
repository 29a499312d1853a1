WITH RECURSIVE
-- include: contributors
, people AS (FROM cohorts),
-- include: model_scores
SELECT model_name, user_id, cutoff_date, probability, prediction FROM scores JOIN people USING (user_id)
