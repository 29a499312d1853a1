categories AS (
    SELECT author_association AS category,
        (row_number() OVER (ORDER BY author_association NULLS LAST) - 1)::INTEGER AS position
    FROM contributor_cohort
    GROUP BY author_association
)
