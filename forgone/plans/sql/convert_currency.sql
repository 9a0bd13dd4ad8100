WITH described AS (
    SELECT ticker, CASE WHEN json_valid(meta_json) THEN meta_json::JSON END AS meta
    FROM issuer_snapshots
)
SELECT
    ticker,
    meta ->> '$.info.longName' AS issuer_name,
    meta ->> '$.info.financialCurrency' AS stated_currency,
    try_cast(meta ->> '$.info.marketCap' AS DOUBLE) AS market_cap,
    period_end, ebitda,
    if(stated_currency = 'BRL' AND revenue > 0 AND market_cap > 4 * revenue, 'USD', stated_currency)
        AS used_currency,
    CASE used_currency WHEN 'BRL' THEN 1 WHEN 'EUR' THEN 5.32 WHEN 'JPY' THEN 0.034
                       WHEN 'KRW' THEN 0.00375 WHEN 'SEK' THEN 0.47 WHEN 'USD' THEN 4.85
    END::DOUBLE AS rate,
    ebitda * rate AS ebitda_brl
FROM described LEFT JOIN pick_statement USING (ticker)
