WITH log AS (
    SELECT o_custkey AS user_id, o_orderdate AS created_at, o_orderkey AS tie_break,
        if(o_orderstatus = 'F', o_orderdate, NULL) AS merged_at, o_orderpriority AS author_association
    FROM orders
),
-- include: default_cohort
SELECT user_id AS o_custkey, frac_merged AS frac_success, author_association AS category,
    avg_days_between_prs AS avg_days_between, days_to_reach_nth_pr AS days_to_reach_nth, label
FROM dataset
