-- Needs `log` and `settings (n, hours)`. One row per setting and author with at least n rows.
-- include: ranked
, features AS (
    SELECT n, hours, user_id,
        count(*) AS n_obs_prs,
        count(merged_at) / n AS frac_merged,
        last(author_association ORDER BY pr_rank) FILTER (author_association IS NOT NULL) AS author_association,
        avg(days_since_prev_pr) AS avg_days_between_prs,
        (epoch_us(max(created_at)) - epoch_us(min(created_at))) // 86400000000 AS days_to_reach_nth_pr,
        min(created_at) AS first_pr_date,
        max(created_at) AS cutoff_date,
        max(created_at) + to_hours(hours) AS outcome_end,
        (SELECT max(created_at) FROM log) AS horizon
    FROM ranked JOIN settings ON pr_rank <= n AND n_prs >= n
    GROUP BY n, hours, user_id
), returns AS (
    SELECT n, hours, user_id, count(*) AS n_returns, min(created_at) AS first_return_at
    FROM features JOIN log USING (user_id)
    WHERE created_at > cutoff_date AND created_at <= outcome_end
    GROUP BY ALL
), cohorts AS (
    SELECT *, outcome_end > horizon AS is_censored, (n_returns IS NOT NULL)::INTEGER AS label
    FROM features LEFT JOIN returns USING (n, hours, user_id)
), dataset AS (
    SELECT user_id, n_obs_prs, frac_merged, author_association, avg_days_between_prs, days_to_reach_nth_pr, label
    FROM cohorts
    WHERE NOT is_censored
)
