-- Needs `points (x, label)`.
span AS (
    SELECT min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
    FROM points
), bins AS (
    SELECT bin, lo + (hi - lo) * (bin - 1) / 20 AS lower_edge, lo + (hi - lo) * bin / 20 AS upper_edge,
        count(x) AS n_authors, count(*) FILTER (label = 1) AS n_positive
    FROM (SELECT *, unnest(range(1, 21))::INTEGER AS bin FROM span)
        LEFT JOIN points ON bin = least(floor(20 * (x - lo) / (hi - lo)) + 1, 20)
    GROUP BY ALL
)
