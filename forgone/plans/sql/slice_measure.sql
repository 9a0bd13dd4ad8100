WITH facts AS (SELECT * FROM item_year_view LEFT JOIN coverage_factors USING (tax_year)),
sliced AS (
    SELECT 'default' AS slice_name, * FROM facts WHERE is_partial IS NOT TRUE
    UNION ALL
    SELECT 'section_c', * FROM facts WHERE section_code = 'C'
    UNION ALL
    SELECT 'recent_import_duty', * FROM facts
    WHERE kind_short = 'Import duty' AND tax_year >= 2020 AND is_partial IS NOT TRUE
)
SELECT
    slice_name, tax_year, sum(amount) AS nominal_amount,
    sum(amount)::DOUBLE * any_value(factor) AS real_amount,
    100 * sum(amount)::DOUBLE / nullif(any_value(annual_value), 0) AS pct_gdp,
    count(DISTINCT group_id) AS n_groups
FROM sliced LEFT JOIN annualize_series ON series_name = 'gdp' AND series_year = tax_year
GROUP BY slice_name, tax_year
