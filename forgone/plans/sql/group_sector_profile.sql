WITH members AS (
    SELECT *, row_number() OVER (PARTITION BY group_id ORDER BY total_amount DESC, entity_key) AS n
    FROM dim_entity JOIN classify_entities USING (entity_id, industry_code)
),
sums AS (
    SELECT group_id, count(DISTINCT sector)::INT AS n_sectors, sum(total_amount) AS total
    FROM members
    GROUP BY group_id
)
SELECT
    group_id, legal_name AS group_name, industry_code, sector, activity, rule, n_sectors,
    total AS total_amount, row_number() OVER (ORDER BY total DESC, group_id) AS rank_no
FROM members JOIN sums USING (group_id)
WHERE n = 1
