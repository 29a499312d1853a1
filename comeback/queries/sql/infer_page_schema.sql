WITH RECURSIVE
-- include: record_keys
SELECT path, max(json_type) AS json_type, count(*) AS n_present, count(*) - count(json_type) AS n_null,
    (SELECT count(*) FROM records) - count(*) AS n_absent
FROM typed_keys
GROUP BY path
