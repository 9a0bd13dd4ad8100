-- The activity that a group's coded members agree on, under both versions of the rules.
SELECT
    version, group_id, min(code_activity) AS activity, count(*) AS n_voters,
    string_agg(DISTINCT industry_code, ', ' ORDER BY industry_code) AS evidence
FROM dim_entity JOIN code_rule_versions USING (industry_code)
WHERE regexp_full_match(entity_id, '[0-9]{14}') AND prefix IS NOT NULL
GROUP BY version, group_id
HAVING count(DISTINCT code_activity) = 1
