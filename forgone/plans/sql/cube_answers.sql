-- The money of every period and combination of filters. Null stands for no filter.
WITH cells AS (
    SELECT
        tax_year, section_code, coalesce(state_code, '') AS state_code, kind_short,
        coalesce(map_value, 'Undetermined') AS theme, amount
    FROM item_year_view LEFT JOIN label_maps ON map_name = 'mechanism_theme' AND map_key = mechanism
),
yearly AS (
    SELECT tax_year, section_code, state_code, kind_short, theme, sum(amount) AS amount
    FROM cells
    GROUP BY tax_year, CUBE (section_code, state_code, kind_short, theme)
),
periods AS (
    SELECT unnest([tax_year::TEXT, 'all', if(is_partial, NULL, 'default')]) AS period, *
    FROM yearly
    LEFT JOIN coverage_factors USING (tax_year)
    LEFT JOIN annualize_series ON series_name = 'gdp' AND series_year = tax_year
)
SELECT
    period, section_code, state_code, kind_short, theme, sum(amount) AS nominal_amount,
    sum(amount::DOUBLE * factor) AS real_amount,
    CASE WHEN period NOT IN ('all', 'default')
         THEN 100 * sum(amount)::DOUBLE / nullif(any_value(annual_value), 0) END AS pct_gdp
FROM periods
WHERE period IS NOT NULL
GROUP BY period, section_code, state_code, kind_short, theme
