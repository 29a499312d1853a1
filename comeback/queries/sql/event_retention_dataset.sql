WITH log AS (
    SELECT user_id, ts AS created_at, (event_id, event_type IS NOT NULL, event_type) AS tie_break,
        if(event_type = 'purchase', ts, NULL) AS merged_at, event_type AS author_association
    FROM events
), settings AS (SELECT 3 AS n, 8 AS hours),
-- include: cohorts
SELECT user_id, frac_merged AS frac_success, author_association AS category,
    avg_days_between_prs AS avg_days_between, days_to_reach_nth_pr AS days_to_reach_nth, label
FROM dataset
