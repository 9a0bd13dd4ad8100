SELECT
    entity_key, tax_year, amount, entity_id, group_id, legal_name, trade_name, industry_code,
    city, state_code, section_code, section_name
FROM fact_entity_year
JOIN dim_entity USING (entity_key)
JOIN dim_industry USING (industry_code)
