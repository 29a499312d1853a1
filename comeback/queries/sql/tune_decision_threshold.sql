WITH RECURSIVE
-- include: labelled_scores
, steps AS (
    SELECT model_name, round(log_odds, 9) + 0 AS log_odds,
        count_if(label = 0) AS negatives, count_if(label = 1) AS positives
    FROM judged
    WHERE user_id IS NOT NULL
    GROUP BY 1, 2
), outcomes AS (
    SELECT model_name, row_number() OVER downwards AS position, log_odds, 1 / (1 + exp(-log_odds)) AS threshold,
        (sum(negatives) OVER model - sum(negatives) OVER downwards)::BIGINT AS tn,
        (sum(negatives) OVER downwards)::BIGINT AS fp,
        (sum(positives) OVER model - sum(positives) OVER downwards)::BIGINT AS fn,
        (sum(positives) OVER downwards)::BIGINT AS tp
    FROM steps
    WINDOW model AS (PARTITION BY model_name), downwards AS (PARTITION BY model_name ORDER BY log_odds DESC)
)
SELECT *, tp / (tp + fp) AS precision, tp / greatest(tp + fn, 1) AS recall, 2 * tp / (2 * tp + fp + fn) AS f1,
    tn / greatest(tn + fp, 1) AS negative_recall,
    row_number() OVER (PARTITION BY model_name ORDER BY f1 DESC, position) = 1 AS is_best
FROM outcomes
