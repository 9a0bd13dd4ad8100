-- Every establishment's labels, under both versions of the rules.
WITH decided AS (
    SELECT
        r.version, entity_id, industry_code,
        CASE WHEN prefix IS NOT NULL THEN 'code'
             WHEN o.group_id IS NOT NULL THEN 'override'
             WHEN s.group_id IS NOT NULL THEN 'sibling'
             ELSE code_rule END AS method,
        CASE method WHEN 'code' THEN code_activity WHEN 'override' THEN o.activity
                    WHEN 'sibling' THEN s.activity ELSE 'Unidentified' END AS activity,
        CASE method WHEN 'override' THEN 'override:' || o.group_id WHEN 'sibling' THEN 'sibling'
                    ELSE code_rule END AS rule,
        CASE method WHEN 'override' THEN o.evidence WHEN 'sibling' THEN s.evidence
                    ELSE industry_code END AS evidence,
        CASE method WHEN 'override' THEN o.source_url END AS source_url
    FROM (SELECT *, regexp_extract(entity_id, '^([0-9]{8})[0-9]{6}$', 1) AS root FROM dim_entity)
    JOIN code_rule_versions r USING (industry_code)
    LEFT JOIN group_overrides o ON o.group_id = nullif(root, '')
    LEFT JOIN consensus_versions s ON s.group_id = root AND s.version = r.version
)
SELECT
    version, entity_id, industry_code, method, activity,
    coalesce(map_value, 'Unidentified') AS sector, rule, evidence, source_url
FROM decided LEFT JOIN label_maps ON map_name = 'activity_sector' AND map_key = activity
