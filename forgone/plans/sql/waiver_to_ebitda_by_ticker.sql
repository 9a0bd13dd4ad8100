WITH sums AS (
    SELECT
        ticker, count(DISTINCT legal_name) AS n_names, count(DISTINCT entity_id) AS n_entities,
        sum(amount) AS amount, sum(if(link_kind = 'proxy', amount, 0)) AS proxy_amount
    FROM stage_totals JOIN match_name_patterns USING (legal_name)
    WHERE tax_year = 2023 AND ticker IS NOT NULL AND NOT is_excluded
    GROUP BY ticker
)
SELECT
    sums.*, ebitda_brl,
    CASE WHEN ebitda_brl > 0 THEN 100 * amount::DOUBLE / ebitda_brl END AS pct_ebitda
FROM sums LEFT JOIN convert_currency USING (ticker)
