-- Needs `log`. Each author's dated rows in order, with the whole days since the one before.
ranked AS (
    SELECT *,
        row_number() OVER history AS pr_rank,
        count(*) OVER (PARTITION BY user_id) AS n_prs,
        (epoch_us(created_at) - epoch_us(lag(created_at) OVER history)) // 86400000000 AS days_since_prev_pr
    FROM log
    WHERE user_id IS NOT NULL AND created_at IS NOT NULL
    WINDOW history AS (PARTITION BY user_id ORDER BY created_at, tie_break)
)
