-- Needs WITH RECURSIVE. Every key of every record, at any depth outside lists.
-- include: page_records
, keys AS (
    SELECT page_id, position, member.key AS path, member.value
    FROM records, json_each(record) AS member
    UNION ALL
    SELECT page_id, position, parent.path || '.' || member.key, member.value
    FROM (FROM keys WHERE json_type(value) = 'OBJECT') AS parent, json_each(parent.value) AS member
), typed_keys AS (
    SELECT *,
        CASE json_type(value)
            WHEN 'NULL' THEN NULL WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
            WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' ELSE 'number'
        END AS json_type
    FROM keys
)
