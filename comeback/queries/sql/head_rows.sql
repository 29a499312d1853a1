SELECT row_number() OVER (ORDER BY created_at DESC NULLS LAST, id DESC, fetched_at DESC)::INTEGER AS position,
    id, user_login, created_at, merged_at, title
FROM pull_requests
QUALIFY position <= 5
