SELECT * REPLACE (
    nullif(user_login, '') AS user_login,
    nullif(author_association, '') AS author_association,
    nullif(title, '') AS title,
    nullif(body, '') AS body
)
FROM pull_requests
