WITH RECURSIVE
-- include: attributions
, gaps AS (
    SELECT model_name, user_id, feature_value, shap_value,
        (row_number() OVER (PARTITION BY model_name ORDER BY feature_value, user_id) - 1)
            // greatest(1, least(50, count(*) OVER (PARTITION BY model_name) // 10)) AS run
    FROM attributions
    WHERE feature = 'remainder__avg_days_between_prs'
), other_features AS (
    SELECT model_name, user_id, feature AS partner, feature_value AS partner_value
    FROM attributions
    WHERE feature != 'remainder__avg_days_between_prs'
), runs AS (
    SELECT model_name, partner, run,
        if(
            max(shap_value) - min(shap_value) < 1e-9 OR max(partner_value) - min(partner_value) < 1e-9,
            0, abs(corr(partner_value, shap_value))
        ) AS strength
    FROM gaps JOIN other_features USING (model_name, user_id)
    GROUP BY ALL
), partners AS (
    SELECT model_name, partner
    FROM runs
    GROUP BY model_name, partner
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY round(sum(strength), 6) DESC, partner) = 1
)
SELECT model_name, user_id, feature_value, shap_value, partner, partner_value
FROM gaps LEFT JOIN (other_features JOIN partners USING (model_name, partner)) USING (model_name, user_id)
