SELECT
    link_no, ticker,
    try_cast(regexp_extract(ebitda_shown, 'EBITDA ([0-9]+(\.[0-9]+)?)', 1) AS DOUBLE) * 1e9
        AS shown_brl,
    ebitda_brl AS recomputed_brl, period_end,
    CASE WHEN ticker IS NULL THEN 'no_ticker'
         WHEN recomputed_brl IS NULL THEN 'no_statement'
         WHEN shown_brl IS NULL THEN 'not_shown'
         WHEN abs(round(shown_brl) - round(recomputed_brl)) <= 5e7 THEN 'match'
         ELSE 'differs' END AS status
FROM issuer_links LEFT JOIN convert_currency USING (ticker)
