SELECT
    row_number() OVER (ORDER BY entity_id) - 1 AS entity_key,
    entity_id,
    left(entity_id, 8) AS group_id,
    arg_max(legal_name, (tax_year, legal_name)) AS legal_name,
    arg_max(trade_name, (tax_year, trade_name)) AS trade_name,
    arg_max(industry_code, (tax_year, industry_code)) AS industry_code,
    arg_max(city, (tax_year, city)) AS city,
    arg_max(state_code, (tax_year, state_code)) AS state_code,
    sum(amount) AS total_amount,
    min(tax_year) AS first_year,
    max(tax_year) AS last_year
FROM stage_totals
GROUP BY entity_id
