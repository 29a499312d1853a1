WITH
-- include: categories
, counts AS (
    SELECT 'contributor_cohort' AS table_name, author_association, count(*) AS n_rows
    FROM contributor_cohort GROUP BY ALL
    UNION ALL
    SELECT 'new_contributors', author_association, count(*) FROM new_contributors GROUP BY ALL
)
SELECT counts.*, position, bool_or(position IS NULL) OVER (PARTITION BY table_name) AS is_refused
FROM counts LEFT JOIN categories ON author_association IS NOT DISTINCT FROM category
