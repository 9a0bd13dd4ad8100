WITH parts AS (
    SELECT 'kind' AS breakdown, kind_short AS part, tax_year, amount FROM item_year_view
    UNION ALL
    SELECT 'item', item_key::TEXT, tax_year, amount FROM item_year_view
    UNION ALL
    SELECT 'sector', sector, tax_year, amount
    FROM entity_year_view JOIN classify_entities USING (entity_id)
    UNION ALL
    SELECT 'section', section_code, tax_year, amount FROM entity_year_view
    UNION ALL
    SELECT 'group', if(regexp_full_match(entity_id, '[0-9]{14}'), group_id, ''), tax_year, amount
    FROM entity_year_view
),
sums AS (
    SELECT breakdown, tax_year, count(DISTINCT part) AS n, sum(amount) AS amount
    FROM parts
    GROUP BY ALL
),
grid AS (
    SELECT unnest(['kind', 'item', 'sector', 'section', 'group']) AS breakdown, tax_year
    FROM (SELECT DISTINCT tax_year FROM parts)
)
SELECT
    breakdown, tax_year, coalesce(n, 0) AS n_parts,
    coalesce(amount, 0) AS parts_amount, coalesce(total, 0) AS total_amount,
    parts_amount - total_amount AS difference,
    abs(difference) < if(breakdown = 'item', 0.01, 0.05) AS ok
FROM grid
LEFT JOIN sums USING (breakdown, tax_year)
LEFT JOIN (SELECT tax_year, sum(amount) AS total FROM stage_totals GROUP BY ALL) USING (tax_year)
