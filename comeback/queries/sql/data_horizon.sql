SELECT max(created_at) AS horizon, count(*) AS n_rows,
    count(*) FILTER (user_id IS NULL OR created_at IS NULL) AS n_ignored_rows
FROM pull_requests
