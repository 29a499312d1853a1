WITH
-- include: page_records
SELECT page_id, position, repo_id,
    (record ->> '$.id')::BIGINT AS id,
    (record ->> '$.user.id')::BIGINT AS user_id,
    record ->> '$.created_at' AS created_at,
    record ->> '$.merged_at' AS merged_at,
    record ->> '$.author_association' AS author_association,
    record ->> '$.title' AS title
FROM records
