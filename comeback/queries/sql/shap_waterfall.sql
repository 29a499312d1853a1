WITH RECURSIVE
-- include: attributions
SELECT model_name, user_id, (row_number() OVER steps)::INTEGER AS step, feature, shap_value,
    base_value + sum(shap_value) OVER steps - shap_value AS start_value,
    base_value + sum(shap_value) OVER steps AS end_value
FROM attributions
WINDOW steps AS (PARTITION BY model_name, user_id ORDER BY round(abs(shap_value), 9) DESC, feature)
