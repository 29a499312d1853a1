WITH
-- include: pull_request_log
,
-- include: ranked
SELECT user_id, pr_rank, id, created_at, days_since_prev_pr FROM ranked
