WITH labelled AS (
    SELECT
        unnest(['sector', 'method']) AS breakdown, unnest([sector, method]) AS label, total_amount
    FROM classify_entities JOIN dim_entity USING (entity_id)
),
sums AS (
    SELECT breakdown, label, count(*) AS n_entities, sum(total_amount) AS amount
    FROM labelled
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY breakdown ORDER BY amount DESC, label)::INT AS rank_no
FROM sums
