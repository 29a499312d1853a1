WITH RECURSIVE
-- include: labelled_scores
SELECT model_name, if(grouping(author_association) = 1, 'all', 'association') AS scope, author_association,
    count(user_id) AS n_rows,
    coalesce(avg((label = prediction)::INTEGER), 0) AS accuracy,
    coalesce(avg(label) FILTER (prediction = 1), 0) AS precision,
    coalesce(avg(prediction) FILTER (label = 1), 0) AS recall,
    coalesce(2 * sum(label * prediction) / nullif(sum(label + prediction), 0), 0) AS f1,
    coalesce(2 * sum(label) / sum(label + 1), 0) AS all_positive_f1
FROM judged
GROUP BY model_name, ROLLUP (author_association)
HAVING scope = 'all' OR n_rows > 0
