WITH texts AS (
    SELECT doc_id, nullif(lower(trim(source)), '') AS host, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM texts
), phrases AS (
    SELECT doc_id, place,
        string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS phrase
    FROM numbered QUALIFY place + 7 <= n_words
), repeated AS (
    SELECT doc_id, place FROM phrases QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT covered_place) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 8)) AS covered_place FROM repeated) GROUP BY doc_id
), measures AS (
    SELECT doc_id, host, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(covered.n, 0) AS n_repeat_words,
        n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
        concat_ws(',',
            CASE WHEN n_words < 20 THEN 'too_short' END,
            CASE WHEN 100 * n_repeat_words > 30 * n_words THEN 'repetitive' END,
            CASE WHEN 10 * n_symbols > n_words THEN 'many_symbols' END,
            CASE WHEN 100 * n_dup_lines > 30 * len(lines) THEN 'repeated_lines' END,
            CASE WHEN word_chars NOT BETWEEN 3 * n_words AND 12 * n_words THEN 'odd_word_length' END
        ) AS failed_rules
    FROM texts LEFT JOIN covered USING (doc_id)
), hosts AS (
    SELECT host, count(*) AS n_docs, count_if(failed_rules != '') AS n_failed,
        sum(n_failed) OVER () / sum(n_docs) OVER () AS mean
    FROM measures WHERE host IS NOT NULL GROUP BY host
), moments AS (
    SELECT sum(n_docs * (n_failed / n_docs - mean) ^ 2 / nullif(mean * (1 - mean), 0)) - (count(*) - 1) AS excess,
        sum(n_docs) - sum(n_docs ^ 2) / sum(n_docs) - (count(*) - 1) AS largest_excess
    FROM hosts
), rates AS (
    SELECT host,
        (SELECT if(excess > 0 AND largest_excess > 0, least(greatest(largest_excess / excess - 1, 2), 1000), 1000)
            FROM moments) AS strength,
        n_failed, n_docs, mean
    FROM hosts
), verdicts AS (
    SELECT host, (n_failed + mean * strength) / (n_docs + strength) AS host_failure_rate FROM rates
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT (base_failed OR coalesce(host_failure_rate > 0.5, false)) AS kept,
    failed_rules, host, host_failure_rate, coalesce(host_failure_rate > 0.5, false) AS host_rejected
FROM measures LEFT JOIN verdicts USING (host)
