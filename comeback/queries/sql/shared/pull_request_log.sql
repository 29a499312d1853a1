log AS (SELECT *, (id, fetched_at) AS tie_break FROM pull_requests)
