WITH members AS (
    SELECT
        dim_entity.group_id, dim_entity.total_amount, method,
        method IN ('no_code', 'unmapped') AS is_open,
        regexp_full_match(entity_id, '[0-9]{14}') AS is_valid
    FROM classify_entities JOIN dim_entity USING (entity_id)
),
open_groups AS (
    SELECT
        group_id, IF(bool_or(method = 'code'), 'conflict', 'no_evidence') AS reason,
        count(*) FILTER (is_open) AS n_open, sum(total_amount) FILTER (is_open) AS open_amount
    FROM members WHERE is_valid GROUP BY group_id HAVING n_open > 0
),
ranked AS (
    SELECT
        group_id, group_name, reason, n_open, open_amount, row_number() OVER so_far AS rank_no,
        (SELECT sum(total_amount) FROM members WHERE is_open) - sum(open_amount) OVER so_far
            AS remaining_amount
    FROM open_groups JOIN dim_group USING (group_id)
    WINDOW so_far AS (ORDER BY open_amount DESC, group_id)
)
SELECT
    ranked.*, remaining_amount::DOUBLE / nullif(total, 0)::DOUBLE AS remaining_share,
    open_amount > 0 AND 20 * (remaining_amount + open_amount) > total AS is_needed
FROM ranked, (SELECT sum(total_amount) AS total FROM members)
