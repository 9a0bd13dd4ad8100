WITH names AS (
    SELECT DISTINCT legal_name, strip_accents(lower(legal_name)) AS folded
    FROM stage_totals
    WHERE legal_name IS NOT NULL
),
patterns AS (SELECT link_no, strip_accents(lower(name_text)) AS pattern FROM issuer_links),
matched AS (
    SELECT legal_name, min(link_no) AS link_no, count(link_no)::INT AS n_matches
    FROM names LEFT JOIN patterns ON contains(folded, pattern)
    GROUP BY legal_name
)
SELECT
    legal_name, link_no, ticker, link_kind, coalesce(is_excluded, false) AS is_excluded, n_matches
FROM matched LEFT JOIN issuer_links USING (link_no)
