-- The item fact with the attributes of its item and establishment.
SELECT
    entity_key, tax_year, item_key, amount, kind_short, benefit, tax, legal_basis, mechanism,
    group_id, state_code, section_code, section_name
FROM fact_item_year
JOIN dim_item USING (item_key)
JOIN dim_entity USING (entity_key)
JOIN dim_industry USING (industry_code)
