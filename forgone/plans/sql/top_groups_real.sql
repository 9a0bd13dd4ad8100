WITH names AS (
    SELECT group_id, first(legal_name ORDER BY total_amount DESC, entity_key) AS group_name
    FROM dim_entity
    WHERE regexp_full_match(entity_id, '[0-9]{14}')
    GROUP BY group_id
)
SELECT
    place::INT AS rank_no, group_id, group_name, n_entities, real_amount,
    real_amount / (SELECT nullif(sum(real_amount), 0) FROM group_real_totals) AS share
FROM ranked_real_totals JOIN names USING (group_id)
WHERE place <= 20
