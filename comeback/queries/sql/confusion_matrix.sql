WITH RECURSIVE
-- include: labelled_scores
SELECT model_name, label, prediction, count(user_id) AS n_rows
FROM (SELECT model_name, unnest([0, 0, 1, 1]) AS label, unnest([0, 1, 0, 1]) AS prediction FROM models)
    LEFT JOIN judged USING (model_name, label, prediction)
GROUP BY ALL
