WITH RECURSIVE
-- include: labelled_scores
, classes AS (
    SELECT model_name, class::VARCHAR AS item,
        coalesce(avg((label = class)::INTEGER) FILTER (prediction = class), 0) AS precision,
        coalesce(avg((prediction = class)::INTEGER) FILTER (label = class), 0) AS recall,
        coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1,
        count(*) FILTER (label = class) AS support
    FROM (SELECT *, unnest([0, 1]) AS class FROM judged)
    GROUP BY model_name, class
)
SELECT * FROM classes
UNION ALL
SELECT model_name, 'macro', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT FROM classes GROUP BY ALL
UNION ALL
SELECT model_name, 'weighted', sum(support * precision) / greatest(sum(support), 1),
    sum(support * recall) / greatest(sum(support), 1), sum(support * f1) / greatest(sum(support), 1),
    sum(support)::BIGINT
FROM classes GROUP BY ALL
UNION ALL
SELECT model_name, 'accuracy', NULL, NULL, coalesce(avg((label = prediction)::INTEGER), 0), count(user_id)
FROM judged GROUP BY ALL
