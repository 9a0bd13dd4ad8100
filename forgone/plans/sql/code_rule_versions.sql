-- The prefix rule that fires for each industry code, under both versions of the rules.
WITH codes AS (
    SELECT
        unnest(['prefix_activity', 'prefix_activity_old']) AS version, industry_code,
        if(length(industry_code) < 5, lpad(industry_code, 5, '0'), industry_code) AS padded,
        padded <> '00000' AND regexp_full_match(padded, '[0-9]{5}') AS is_code
    FROM dim_industry
)
SELECT
    version, industry_code, map_key AS prefix, map_value AS code_activity,
    CASE WHEN NOT is_code THEN 'no_code'
         WHEN map_key IS NULL THEN 'unmapped'
         ELSE 'prefix_' || length(map_key) || ':' || map_key END AS code_rule
FROM codes LEFT JOIN label_maps
    ON map_name = version AND is_code
    AND length(map_key) IN (2, 3, 5) AND starts_with(padded, map_key)
QUALIFY row_number() OVER (PARTITION BY version, industry_code ORDER BY length(map_key) DESC) = 1
