WITH items AS (
    SELECT tax_year, sum(nominal_amount) AS total FROM export_composition_and_cost GROUP BY ALL
),
cells AS (SELECT tax_year, sum(amount) AS total FROM exact_cube GROUP BY ALL)
SELECT
    tax_year, amount AS warehouse_amount, real_amount AS report_real,
    coalesce(items.total, 0) AS composition_amount, coalesce(cells.total, 0)::BIGINT AS cube_amount,
    warehouse_amount = composition_amount AS agrees
FROM mart_year
JOIN annual_real_series USING (tax_year)
LEFT JOIN items USING (tax_year)
LEFT JOIN cells USING (tax_year)
