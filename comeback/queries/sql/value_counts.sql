SELECT author_association, count(*) AS n_rows,
    row_number() OVER (ORDER BY count(*) DESC, author_association) AS position
FROM pull_requests
WHERE author_association IS NOT NULL
GROUP BY author_association
