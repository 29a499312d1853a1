deliveries AS (
    SELECT *, 0 AS source FROM pull_requests
    UNION ALL BY NAME
    SELECT *, 1 AS source FROM pr_updates
), newest AS (
    SELECT *,
        count(*) OVER (PARTITION BY id) AS n_deliveries,
        max(updated_at) FILTER (source = 0) OVER (PARTITION BY id) AS stored_updated_at
    FROM deliveries
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, fetched_at DESC, source DESC) = 1
)
