SELECT
    entity_id, e.industry_code, total_amount, b.activity, b.sector, b.method,
    a.activity <> b.activity AS relabelled
FROM dim_entity e
JOIN classification_versions a USING (entity_id)
JOIN classify_entities b USING (entity_id)
WHERE version = 'prefix_activity_old'
