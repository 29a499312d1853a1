WITH
-- include: column_verdicts
SELECT column_name, count(row_no) - count(value) AS n_null, count(parsed) AS n_parsed,
    count(value) - count(parsed) AS n_bad, min(parsed) AS earliest, max(parsed) AS latest
FROM verdicts LEFT JOIN time_cells USING (column_name)
WHERE is_time
GROUP BY ALL
