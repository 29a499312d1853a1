-- include: model_paths
, reached AS (
    SELECT user_id, leaf
    FROM leaf_tests JOIN inputs USING (feature)
    GROUP BY ALL
    HAVING bool_and((feature_value <= threshold) = goes_left)
    UNION ALL
    SELECT user_id, unnest((SELECT list(leaf) FROM leaves WHERE len(tests) = 0)) FROM people
), scores AS (
    SELECT model_name, user_id, sum(leaf_value) AS log_odds,
        1 / (1 + exp(-log_odds)) AS probability, (log_odds > 0)::INTEGER AS prediction
    FROM reached JOIN leaves USING (leaf)
    GROUP BY model_name, user_id
)
