WITH decided AS (
    SELECT prefix, industry_code, total_amount
    FROM dim_entity JOIN code_rule_versions USING (industry_code)
    WHERE version = 'prefix_activity'
)
SELECT
    r.map_key AS prefix, (5 - length(r.map_key))::INT AS priority, r.map_value AS activity,
    coalesce(s.map_value, 'Unidentified') AS sector,
    count(industry_code) AS n_entities, count(DISTINCT industry_code) AS n_codes,
    coalesce(sum(total_amount), 0) AS amount
FROM label_maps r
LEFT JOIN label_maps s ON s.map_name = 'activity_sector' AND s.map_key = r.map_value
LEFT JOIN decided ON decided.prefix = r.map_key
WHERE r.map_name = 'prefix_activity'
GROUP BY ALL
