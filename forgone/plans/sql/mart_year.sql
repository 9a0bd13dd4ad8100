WITH years AS (
    SELECT
        tax_year, sum(amount) AS total,
        count(DISTINCT entity_id) AS n_entities, count(DISTINCT left(entity_id, 8)) AS n_groups
    FROM stage_totals
    GROUP BY tax_year
),
shares AS (
    SELECT
        tax_year, amount::DOUBLE / nullif(total, 0)::DOUBLE AS share,
        row_number() OVER (PARTITION BY tax_year ORDER BY amount DESC) AS place
    FROM group_year_sums JOIN years USING (tax_year)
)
SELECT
    tax_year, total AS amount, n_entities, n_groups,
    p.annual_value AS price_index, g.annual_value AS gdp,
    100 * total::DOUBLE / nullif(g.annual_value, 0) AS pct_gdp,
    10000 * sum(share * share) AS hhi,
    sum(share) FILTER (place <= 10) AS share_top_ten,
    sum(share) FILTER (place <= 100) AS share_top_hundred
FROM years
JOIN shares USING (tax_year)
LEFT JOIN annualize_series p ON p.series_name = 'prices' AND p.series_year = tax_year
LEFT JOIN annualize_series g ON g.series_name = 'gdp' AND g.series_year = tax_year
GROUP BY ALL
