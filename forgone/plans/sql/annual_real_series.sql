WITH years AS (SELECT tax_year, sum(amount) AS nominal_amount FROM stage_totals GROUP BY ALL)
SELECT
    tax_year, nominal_amount, first_month, last_month, is_partial, origin_index, factor,
    nominal_amount::DOUBLE * factor AS real_amount,
    sum(nominal_amount) OVER () AS total_nominal,
    coalesce(sum(nominal_amount::DOUBLE * factor) OVER (), 0) AS total_real
FROM years LEFT JOIN coverage_factors USING (tax_year)
