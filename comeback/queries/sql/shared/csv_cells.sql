-- The header of each export, and one row for each field of its well-formed records.
lines AS (
    SELECT file_id, generate_subscripts(found, 1) AS line_no, regexp_replace(unnest(found), '\r?\n$', '') AS line
    FROM (SELECT file_id, regexp_extract_all(content, '("[^"]*"?|[^"\n])*\n?') AS found FROM pr_csv_files)
), split_lines AS (
    SELECT file_id, line_no,
        line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
        len(regexp_extract_all(line, '"')) % 2 = 0 AS is_closed,
        [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
         FOR field IN regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1)] AS fields
    FROM lines
    WHERE line != ''
), headers AS (
    SELECT file_id, fields AS names FROM split_lines WHERE is_header AND is_closed
), cells AS (
    SELECT file_id, line_no, column_name,
        if(text IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'), NULL, text) AS value
    FROM (
        SELECT file_id, line_no, unnest(names) AS column_name, unnest(fields) AS text
        FROM split_lines JOIN headers USING (file_id)
        WHERE NOT is_header AND is_closed AND len(fields) = len(names)
    )
)
