WITH sums AS (
    SELECT sector, tax_year, sum(amount) AS amount
    FROM stage_totals JOIN classify_entities USING (entity_id)
    GROUP BY ALL
),
cells AS (
    SELECT sector, tax_year, coalesce(amount, 0)::DOUBLE * factor AS real_amount
    FROM (SELECT DISTINCT sector FROM classify_entities)
    JOIN annual_real_series ON factor IS NOT NULL
    LEFT JOIN sums USING (sector, tax_year)
)
SELECT
    *,
    sum(real_amount) OVER (PARTITION BY sector) AS sector_total,
    sector_total / nullif(sum(real_amount) OVER (), 0) AS sector_share
FROM cells
