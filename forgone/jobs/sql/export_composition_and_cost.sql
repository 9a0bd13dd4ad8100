WITH sums AS (SELECT item_key, tax_year, sum(amount) AS amount FROM fact_item_year GROUP BY ALL),
grid AS (
    SELECT *, unnest((SELECT list(DISTINCT tax_year) FROM stage_totals)) AS tax_year FROM dim_item
)
SELECT
    item_key, tax_year, kind_short,
    coalesce(benefit, 'Unknown') AS benefit,
    coalesce(tax, 'Unknown') AS tax,
    coalesce(legal_basis, 'Unknown') AS legal_basis,
    mechanism, coalesce(map_value, 'Undetermined') AS theme,
    coalesce(amount, 0) AS nominal_amount, nominal_amount::DOUBLE * factor AS real_amount
FROM grid
LEFT JOIN sums USING (item_key, tax_year)
LEFT JOIN coverage_factors USING (tax_year)
LEFT JOIN label_maps ON map_name = 'mechanism_theme' AND map_key = mechanism
