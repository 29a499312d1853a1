WITH RECURSIVE
-- include: contributors
, people AS (FROM cohorts WHERE NOT is_censored),
-- include: model_scores
SELECT model_name, year(timezone('UTC', cutoff_date))::INTEGER AS cutoff_year,
    count(*) FILTER (label = 0 AND prediction = 0) AS tn, count(*) FILTER (label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (label = 1 AND prediction = 0) AS fn, count(*) FILTER (label = 1 AND prediction = 1) AS tp,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
    2 * sum(label) / (sum(label) + count(*)) AS all_positive_f1
FROM scores JOIN people USING (user_id)
GROUP BY model_name, cutoff_year
