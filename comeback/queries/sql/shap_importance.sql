WITH RECURSIVE
-- include: attributions
SELECT model_name, feature, avg(abs(shap_value)) AS importance,
    row_number() OVER (PARTITION BY model_name ORDER BY round(importance, 9) DESC, feature)::INTEGER AS position
FROM attributions
GROUP BY model_name, feature
