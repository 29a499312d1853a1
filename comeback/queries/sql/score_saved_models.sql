WITH RECURSIVE people AS (FROM new_contributors),
-- include: model_scores
SELECT * FROM scores
