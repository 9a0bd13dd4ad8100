WITH facets AS (
    SELECT group_id, 'member' AS facet, entity_id AS facet_value, tax_year, amount
    FROM entity_year_view
    UNION ALL
    SELECT group_id, 'year', tax_year::TEXT, tax_year, amount FROM entity_year_view
    UNION ALL
    SELECT group_id, 'legal_basis', coalesce(legal_basis, 'Unknown'), tax_year, amount
    FROM item_year_view
),
yearly AS (SELECT * EXCLUDE (amount), sum(amount) AS amount FROM facets GROUP BY ALL)
SELECT
    group_id, facet, facet_value,
    sum(amount) AS nominal_amount, sum(amount::DOUBLE * factor) AS real_amount
FROM yearly LEFT JOIN coverage_factors USING (tax_year)
GROUP BY ALL
