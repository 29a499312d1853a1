WITH RECURSIVE
-- include: record_keys
SELECT page_id, position, path,
    CASE WHEN json_type = 'string' THEN value ->> '$' END AS text_value,
    CASE WHEN json_type = 'number' THEN value::DOUBLE END AS number_value,
    CASE WHEN json_type = 'boolean' THEN value::BOOLEAN END AS bool_value,
    CASE WHEN json_type = 'array' THEN json_array_length(value)::INTEGER END AS list_length
FROM typed_keys
WHERE json_type != 'object'
