WITH
-- include: page_records
SELECT page_id, position,
    (record ->> '$.id')::BIGINT AS id,
    (record ->> '$.user.id')::BIGINT AS user_id,
    record ->> '$.user.login' AS user_login,
    record ->> '$.state' AS state,
    record ->> '$.created_at' AS created_at,
    record ->> '$.merged_at' AS merged_at,
    record ->> '$.author_association' AS author_association,
    record ->> '$.title' AS title,
    record ->> '$.body' AS body,
    record ->> '$.base.repo.name' AS base_repo_name,
    record ->> '$.head.repo.license.key' AS head_repo_license_key,
    if(json_type(record, '$.labels') = 'ARRAY', json_array_length(record, '$.labels'), NULL)::INTEGER AS n_labels
FROM records
