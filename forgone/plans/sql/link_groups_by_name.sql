WITH RECURSIVE keyed AS (
    SELECT
        left(entity_id, 8) AS group_id, amount,
        regexp_replace(strip_accents(lower(legal_name)), '[^a-z0-9]', '', 'g') AS name_key
    FROM stage_totals
    WHERE regexp_full_match(entity_id, '[0-9]{14}')
),
names AS (SELECT DISTINCT group_id, name_key FROM keyed WHERE name_key <> ''),
sums AS (SELECT group_id, sum(amount) AS group_amount FROM keyed GROUP BY ALL),
-- A group takes over any lower label from a group with one of its names, until none changes.
labels(group_id, family_id) USING KEY (group_id) AS (
    SELECT group_id, group_id FROM sums
    UNION ALL
    SELECT group_id, min(offered)
    FROM (
        SELECT name_key, min(family_id) AS offered
        FROM labels JOIN names USING (group_id)
        GROUP BY name_key
    )
    JOIN names USING (name_key)
    JOIN recurring.labels USING (group_id)
    WHERE offered < family_id
    GROUP BY group_id
)
SELECT
    group_id, family_id, count(*) OVER (PARTITION BY family_id) AS n_groups, group_amount,
    sum(group_amount) OVER (PARTITION BY family_id) AS family_amount
FROM labels JOIN sums USING (group_id)
