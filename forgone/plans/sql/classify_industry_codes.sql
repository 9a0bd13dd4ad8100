SELECT
    industry_code,
    coalesce(code_activity, 'Unidentified') AS activity,
    coalesce(s.map_value, 'Unidentified') AS sector,
    code_rule AS rule,
    coalesce(c.map_value, 'Not in catalogue') AS catalog_desc
FROM code_rule_versions
LEFT JOIN label_maps s
    ON s.map_name = 'activity_sector' AND s.map_key = coalesce(code_activity, 'Unidentified')
LEFT JOIN label_maps c ON c.map_name = 'industry_catalog' AND c.map_key = industry_code
WHERE version = 'prefix_activity'
