WITH
-- include: pull_request_log
,
-- include: ranked
SELECT user_id, id, created_at, if(pr_rank <= 3, 'observed', 'future') AS phase, n_prs
FROM ranked
WHERE n_prs >= 3
