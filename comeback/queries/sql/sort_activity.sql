SELECT row_number() OVER (ORDER BY user_login NULLS LAST, created_at NULLS LAST, id, fetched_at) AS position,
    user_login, created_at, id, fetched_at
FROM pull_requests
