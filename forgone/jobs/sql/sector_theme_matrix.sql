WITH members AS (
    SELECT
        tax_year, sector, coalesce(map_value, 'Undetermined') AS theme, entity_key, entity_id,
        e.group_id, legal_name, sum(amount) AS amount
    FROM item_year_view
    JOIN dim_entity e USING (entity_key)
    JOIN classify_entities USING (entity_id)
    LEFT JOIN label_maps ON map_name = 'mechanism_theme' AND map_key = mechanism
    GROUP BY ALL
)
SELECT
    tax_year, sector, theme, sum(amount) AS nominal_amount,
    sum(amount)::DOUBLE * any_value(factor) AS real_amount,
    100 * sum(amount)::DOUBLE / nullif(any_value(annual_value), 0) AS pct_gdp,
    count(DISTINCT group_id) AS n_groups,
    first(entity_id ORDER BY amount DESC, entity_key) AS lead_entity_id,
    first(legal_name ORDER BY amount DESC, entity_key) AS lead_name
FROM members
LEFT JOIN coverage_factors USING (tax_year)
LEFT JOIN annualize_series ON series_name = 'gdp' AND series_year = tax_year
GROUP BY tax_year, sector, theme
