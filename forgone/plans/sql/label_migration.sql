SELECT
    a.activity AS old_activity, b.activity AS new_activity,
    a.sector AS old_sector, b.sector AS new_sector,
    count(*) AS n_entities, sum(total_amount) AS amount
FROM dim_entity
JOIN classification_versions a USING (entity_id)
JOIN classify_entities b USING (entity_id)
WHERE version = 'prefix_activity_old'
GROUP BY ALL
