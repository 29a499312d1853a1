WITH
-- include: cohort_description
, points AS (
    SELECT avg_days_between_prs AS x, label FROM contributor_cohort
),
-- include: twenty_bins
SELECT 'shape' AS section, 'table' AS item, 'rows' AS stat, count(*)::DOUBLE AS value FROM contributor_cohort
UNION ALL
SELECT 'shape', 'table', 'columns', count(*) FROM (DESCRIBE contributor_cohort)
UNION ALL
SELECT 'describe', * FROM described UNPIVOT INCLUDE NULLS (value FOR stat IN (COLUMNS(* EXCLUDE item)))
UNION ALL
SELECT 'label', label::VARCHAR, 'count', count(*) FROM contributor_cohort GROUP BY label
UNION ALL
SELECT 'association', author_association, 'count', count(*)
FROM contributor_cohort WHERE author_association IS NOT NULL GROUP BY author_association
UNION ALL
SELECT 'association_label', author_association, label::VARCHAR, count(*)
FROM contributor_cohort WHERE author_association IS NOT NULL GROUP BY author_association, label
UNION ALL
SELECT 'histogram', bin::VARCHAR, unnest(['lower', 'upper', 'count']), unnest([lower_edge, upper_edge, n_authors])
FROM bins
