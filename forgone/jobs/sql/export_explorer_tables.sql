WITH series AS (
    SELECT
        entity_key,
        string_agg(concat_ws(' ', tax_year - 2015, units), ' ' ORDER BY tax_year)
            FILTER (grain = 'entity_year') AS year_series,
        string_agg(concat_ws(' ', tax_year - 2015, item_key, units), ' '
            ORDER BY tax_year, item_key) FILTER (grain = 'item_year') AS item_series
    FROM rounded_cells
    GROUP BY entity_key
)
SELECT
    entity_key, entity_id, legal_name,
    if(trade_name IS NULL OR trade_name = legal_name, '', trade_name) AS trade_name,
    industry_code,
    dense_rank() OVER (ORDER BY state_code, city) - 1 AS place_key,
    dense_rank() OVER (ORDER BY sector) - 1 AS sector_key,
    dense_rank() OVER (ORDER BY activity) - 1 AS activity_key,
    year_series, coalesce(item_series, '') AS item_series
FROM dim_entity
JOIN classify_entities USING (entity_id, industry_code)
JOIN series USING (entity_key)
