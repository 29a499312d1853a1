judged_pages AS (
    SELECT *,
        CASE WHEN http_status = 200 AND json_valid(payload) THEN
            CASE WHEN json_type(payload) = 'ARRAY' THEN json_extract(payload, '$[*]') END
        END AS page
    FROM pr_pages
), records AS (
    SELECT page_id, repo_id, generate_subscripts(page, 1)::INTEGER AS position, unnest(page) AS record
    FROM judged_pages
)
