WITH
-- include: categories
SELECT user_id, position, category, (author_association IS NOT DISTINCT FROM category)::INTEGER AS value
FROM (SELECT *, unnest((SELECT list(categories) FROM categories), recursive := true) FROM new_contributors)
