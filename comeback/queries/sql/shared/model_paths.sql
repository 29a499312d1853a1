-- Needs WITH RECURSIVE and `people`. Each leaf with the tests on its path, and everyone's feature values.
paths AS (
    SELECT model_name, tree_id, 0 AS place,
        []::STRUCT(feature VARCHAR, threshold DOUBLE, goes_left BOOLEAN, share DOUBLE)[] AS tests
    FROM model_trees
    UNION ALL
    SELECT model_name, tree_id, child,
        list_append(tests, {
            feature: node.feature, threshold: node.threshold,
            goes_left: child = node.left_child, share: nodes[child + 1].cover / node.cover
        })
    FROM (
        SELECT *, unnest([node.left_child, node.right_child]) AS child
        FROM (SELECT *, nodes[place + 1] AS node FROM paths JOIN model_trees USING (model_name, tree_id))
        WHERE node.feature IS NOT NULL
    )
), leaves AS MATERIALIZED (
    SELECT row_number() OVER () AS leaf, model_name, tests, nodes[place + 1].leaf_value AS leaf_value
    FROM paths JOIN model_trees USING (model_name, tree_id)
    WHERE nodes[place + 1].feature IS NULL
), leaf_tests AS (
    SELECT leaf, model_name, unnest(tests, recursive := true) FROM leaves
), inputs AS (
    SELECT user_id, feature,
        CASE feature
            WHEN 'remainder__frac_merged' THEN frac_merged
            WHEN 'remainder__avg_days_between_prs' THEN ln(1 + avg_days_between_prs)
            WHEN 'remainder__days_to_reach_nth_pr' THEN days_to_reach_nth_pr
            ELSE coalesce(feature = 'cat__author_association_' || author_association, false)::INTEGER
        END AS feature_value
    FROM (SELECT *, unnest((SELECT list(DISTINCT feature) FROM leaf_tests)) AS feature FROM people)
)
