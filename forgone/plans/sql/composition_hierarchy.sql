WITH repeated AS (SELECT unnest([0, 1, 2, 3]) AS depth, * FROM item_year_view),
yearly AS (
    SELECT
        depth,
        if(depth >= 1, kind_short, '') AS kind_short,
        if(depth >= 2, coalesce(benefit, 'Unknown'), '') AS benefit,
        if(depth >= 3, coalesce(tax, 'Unknown'), '') AS tax,
        tax_year, sum(amount) AS amount
    FROM repeated
    GROUP BY ALL
)
SELECT depth, kind_short, benefit, tax, sum(amount::DOUBLE * factor) AS real_amount
FROM yearly JOIN coverage_factors USING (tax_year)
WHERE factor IS NOT NULL
GROUP BY ALL
