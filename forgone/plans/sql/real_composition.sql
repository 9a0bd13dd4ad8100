WITH labelled AS (
    SELECT 'kind' AS breakdown, kind_short AS label, tax_year, amount FROM item_year_view
    UNION ALL
    SELECT 'tax', coalesce(tax, 'Unknown'), tax_year, amount FROM item_year_view
),
yearly AS (SELECT breakdown, label, tax_year, sum(amount) AS amount FROM labelled GROUP BY ALL),
totals AS (
    SELECT breakdown, label, sum(amount::DOUBLE * factor ORDER BY tax_year) AS real_amount
    FROM yearly JOIN coverage_factors USING (tax_year)
    WHERE factor IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    real_amount / nullif(sum(real_amount) OVER (PARTITION BY breakdown), 0) AS share,
    row_number() OVER (PARTITION BY breakdown ORDER BY real_amount DESC, label)::INT AS rank_no
FROM totals
