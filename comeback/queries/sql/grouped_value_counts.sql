SELECT author_association, label, count(*) AS n_rows
FROM contributor_cohort
WHERE author_association IS NOT NULL
GROUP BY ALL
