-- include: pull_request_log
,
-- include: default_cohort
