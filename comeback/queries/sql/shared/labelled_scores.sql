people AS (FROM contributor_cohort),
-- include: model_scores
, models AS (
    SELECT DISTINCT model_name FROM model_trees
), judged AS (
    FROM models LEFT JOIN (scores JOIN people USING (user_id)) USING (model_name)
)
