SELECT
    file_name, record_no, year_no AS tax_year, entity_id,
    nullif(trim(legal_name, ' ' || chr(160)), '') AS legal_name,
    nullif(trim(trade_name, ' ' || chr(160)), '') AS trade_name,
    coalesce(nullif(industry_code, ''), '00000') AS industry_code,
    coalesce(nullif(trim(industry_desc, ' ' || chr(160)), ''), 'Unknown') AS industry_desc,
    nullif(trim(city, ' ' || chr(160)), '') AS city,
    nullif(trim(state_code, ' ' || chr(160)), '') AS state_code,
    value AS amount
FROM valued_totals
WHERE entity_id <> '' AND year_no IS NOT NULL AND value IS NOT NULL
