WITH
-- include: pull_request_log
,
-- include: ranked
SELECT DISTINCT user_id, n_prs FROM ranked WHERE n_prs >= 3
