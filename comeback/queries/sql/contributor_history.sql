SELECT row_number() OVER (ORDER BY created_at NULLS LAST, id, fetched_at) AS position,
    user_login, created_at, merged_at, coalesce(title, 'no_title') AS title
FROM pull_requests
WHERE user_login = (SELECT min(user_login) FROM pull_requests)
