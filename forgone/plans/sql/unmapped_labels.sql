WITH used AS (
    SELECT 'activity_sector' AS map_name, activity AS map_key, total_amount AS amount
    FROM classify_entities JOIN dim_entity USING (entity_id)
    WHERE activity <> 'Unidentified'
    UNION ALL
    SELECT 'mechanism_theme', mechanism, total_amount FROM dim_item
    UNION ALL
    SELECT 'industry_catalog', industry_code, amount FROM stage_totals
    WHERE industry_code <> '00000'
)
SELECT map_name, map_key, count(*) AS n_rows, sum(amount) AS amount
FROM used ANTI JOIN label_maps USING (map_name, map_key)
GROUP BY ALL
