WITH keyed AS (
    SELECT
        group_id, group_name,
        regexp_replace(strip_accents(lower(group_name)), '[^a-z0-9]', '', 'g') AS name_key
    FROM dim_group
    WHERE regexp_full_match(group_id, '[0-9]{8}') AND length(name_key) >= 12
)
SELECT
    a.group_id AS group_a, b.group_id AS group_b, a.group_name AS name_a, b.group_name AS name_b,
    levenshtein(a.name_key, b.name_key)::INT AS edit_distance
FROM keyed a JOIN keyed b
    ON a.group_id < b.group_id AND abs(length(a.name_key) - length(b.name_key)) <= 2
WHERE edit_distance <= 2
