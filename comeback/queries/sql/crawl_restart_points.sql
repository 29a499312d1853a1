WITH
-- include: page_records
, crawls AS (
    SELECT repo_id, count(*) AS n_requests, count(*) - count(page) AS n_failed,
        coalesce(sum(len(page)), 0)::BIGINT AS n_records
    FROM judged_pages
    GROUP BY ALL
), latest AS (
    SELECT repo_id, page_no, last(len(page) ORDER BY fetched_at, page_id) AS length
    FROM judged_pages
    WHERE page IS NOT NULL
    GROUP BY ALL
), stops AS (
    SELECT repo_id, page_no, length IS NOT NULL AS is_complete
    FROM (SELECT repo_id, unnest(range(1, n_requests + 2)) AS page_no FROM crawls)
        LEFT JOIN latest USING (repo_id, page_no)
    WHERE coalesce(length, 0) = 0
    QUALIFY row_number() OVER (PARTITION BY repo_id ORDER BY page_no) = 1
)
SELECT crawls.*, is_complete, if(is_complete, NULL, page_no)::INTEGER AS next_page
FROM crawls JOIN stops USING (repo_id)
