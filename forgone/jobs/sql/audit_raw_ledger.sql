WITH events AS (
    SELECT file_year, 'record' AS kind, value AS amount FROM valued_detail
    UNION ALL SELECT file_year, 'repeat', amount FROM duplicate_rows
    UNION ALL SELECT file_year, finding, amount FROM suspect_rows
    UNION ALL SELECT file_year, if(status = 'ok', 'match', 'mismatch'), NULL FROM reconcile_sources
),
with_overall AS (
    SELECT * FROM events
    UNION ALL SELECT 'all', kind, amount FROM events
    UNION ALL SELECT 'all', NULL, NULL
)
SELECT
    file_year,
    count(*) FILTER (kind = 'record') AS n_records,
    coalesce(sum(amount) FILTER (kind = 'record'), 0) AS amount,
    count(*) FILTER (kind = 'repeat') AS n_repeats,
    coalesce(sum(amount) FILTER (kind = 'repeat'), 0) AS repeat_amount,
    count(*) FILTER (kind = 'negative') AS n_negative,
    coalesce(sum(amount) FILTER (kind = 'negative'), 0) AS negative_amount,
    count(*) FILTER (kind = 'sentinel') AS n_sentinel,
    coalesce(sum(amount) FILTER (kind = 'sentinel'), 0) AS sentinel_amount,
    count(*) FILTER (kind = 'no_code') AS n_no_code,
    coalesce(sum(amount) FILTER (kind = 'no_code'), 0) AS no_code_amount,
    count(*) FILTER (kind = 'unreadable') AS n_unreadable,
    count(*) FILTER (kind = 'mismatch') AS n_mismatches
FROM with_overall
GROUP BY file_year
