WITH sums AS (
    SELECT legal_name, sum(amount) AS amount FROM stage_totals WHERE tax_year = 2023 GROUP BY ALL
)
SELECT
    line_no, fiscal_rank, legal_name, l.ticker,
    coalesce(amount, 0) AS nominal_2023,
    nominal_2023::DOUBLE * factor AS real_2023,
    if(ebitda_shown IS NULL, recomputed_brl, shown_brl) AS ebitda,
    CASE WHEN ebitda IS NOT NULL THEN if(ebitda_shown IS NULL, 'supplement', 'shown') END AS origin,
    CASE WHEN ebitda > 0 THEN 100 * real_2023 / ebitda END AS pct_real,
    CASE WHEN ebitda > 0 THEN 100 * nominal_2023::DOUBLE / ebitda END AS pct_nominal,
    CASE WHEN ebitda IS NULL THEN if(l.ticker IS NULL, 'no_ticker', 'no_statement')
         ELSE coalesce(scope_note, l.link_kind) END AS scope
FROM top_names
JOIN match_name_patterns USING (legal_name)
LEFT JOIN sums USING (legal_name)
LEFT JOIN issuer_links l USING (link_no)
LEFT JOIN recheck_earnings USING (link_no)
LEFT JOIN coverage_factors ON tax_year = 2023
