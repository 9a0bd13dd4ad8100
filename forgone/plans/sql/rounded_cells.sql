-- The cells of the three whole-unit exports, before and after rounding half-even.
WITH cells AS (
    SELECT 'entity_year' AS grain, * FROM fact_entity_year
    UNION ALL BY NAME
    SELECT 'item_year' AS grain, * FROM fact_item_year
    UNION ALL BY NAME
    SELECT
        'cube' AS grain, tax_year, item_key, section_code, coalesce(state_code, '') AS state_code,
        sum(amount) AS amount
    FROM item_year_view
    GROUP BY ALL
)
SELECT *, if(abs(amount) % 2 = 0.5, trunc(amount), round(amount))::BIGINT AS units FROM cells
