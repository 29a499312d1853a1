WITH RECURSIVE
-- include: attributions
SELECT model_name, feature, count(*) AS n_rows, avg(shap_value) AS mean_shap, min(shap_value) AS min_shap,
    quantile_cont(shap_value, 0.25) AS q25, quantile_cont(shap_value, 0.5) AS q50,
    quantile_cont(shap_value, 0.75) AS q75, max(shap_value) AS max_shap,
    if(
        max_shap - min_shap < 1e-9 OR max(feature_value) - min(feature_value) < 1e-9,
        NULL, corr(feature_value, shap_value)
    ) AS correlation
FROM attributions
GROUP BY model_name, feature
