SELECT
    grain, tax_year, count(*) AS n_cells, sum(amount) AS exact_amount,
    sum(units)::BIGINT AS rounded_amount, sum(amount - units) AS drift
FROM rounded_cells
GROUP BY ALL
