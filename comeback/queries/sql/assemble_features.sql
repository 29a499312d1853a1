WITH
-- include: categories
SELECT user_id, position, 'cat__author_association_' || coalesce(category, 'nan') AS feature,
    (author_association IS NOT DISTINCT FROM category)::DOUBLE AS feature_value, label
FROM (SELECT *, unnest((SELECT list(categories) FROM categories), recursive := true) FROM contributor_cohort)
UNION ALL
SELECT user_id, ((SELECT count(*) FROM categories) + unnest([0, 1, 2]))::INTEGER,
    unnest(['remainder__frac_merged', 'remainder__avg_days_between_prs', 'remainder__days_to_reach_nth_pr']),
    unnest([frac_merged, ln(1 + avg_days_between_prs), days_to_reach_nth_pr]), label
FROM contributor_cohort
