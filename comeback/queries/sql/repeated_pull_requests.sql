SELECT id, count(*) AS n_rows, count(DISTINCT fetched_at) AS n_fetches, count(DISTINCT updated_at) AS n_versions,
    min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
    count(DISTINCT (user_id, created_at, merged_at, author_association)) > 1 AS has_conflict
FROM pull_requests
GROUP BY id
HAVING count(*) > 1
