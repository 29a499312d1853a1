-- Shapley values by their definition, summed over leaves. Sets of a leaf's features are bit masks: `subset`
-- holds the known ones, and `passed` those whose tests a person passes.
people AS (FROM new_contributors),
-- include: model_paths
, players AS (
    SELECT leaf, feature, product(share) AS share,
        1 << (row_number() OVER (PARTITION BY leaf ORDER BY feature) - 1) AS bit,
        count(*) OVER (PARTITION BY leaf) AS n_players
    FROM leaf_tests
    GROUP BY leaf, feature
), game AS (
    SELECT leaf, subset, bit_count(subset) AS size, unnest(range(1 << n_players)) AS passed,
        product(if(subset & bit = 0, share, 1)) AS chance
    FROM (SELECT *, unnest(range(1 << n_players)) AS subset FROM players)
    GROUP BY leaf, subset, n_players
), leaf_shares AS (
    SELECT leaf, passed, feature,
        sum(if(subset & passed = subset, chance, 0) * if(
            subset & bit > 0,
            gamma(greatest(size, 1)) * gamma(n_players - size + 1),
            -gamma(size + 1) * gamma(greatest(n_players - size, 1))
        ) / gamma(n_players + 1)) AS share
    FROM game JOIN players USING (leaf)
    GROUP BY ALL
), visits AS (
    SELECT user_id, leaf, bit_or(bit) - bit_or(if((feature_value <= threshold) = goes_left, 0, bit)) AS passed
    FROM leaf_tests JOIN players USING (leaf, feature) JOIN inputs USING (feature)
    GROUP BY ALL
), bases AS (
    SELECT model_name, sum(leaf_value * coalesce(list_product([test.share FOR test IN tests]), 1)) AS base_value
    FROM leaves
    GROUP BY ALL
), attributions AS MATERIALIZED (
    SELECT model_name, user_id, feature, feature_value, shap_value, base_value
    FROM (
        SELECT model_name, user_id, feature, sum(leaf_value * share) AS shap_value
        FROM visits JOIN leaf_shares USING (leaf, passed) JOIN leaves USING (leaf)
        GROUP BY ALL
    ) JOIN inputs USING (user_id, feature) JOIN bases USING (model_name)
)
