WITH sums AS (
    SELECT
        left(d.entity_id, 8) AS group_id, sum(d.amount) AS amount,
        count(occurrence) AS n_repeats, coalesce(sum(r.amount), 0) AS repeat_amount
    FROM stage_detail d LEFT JOIN duplicate_rows r USING (file_name, record_no)
    GROUP BY 1
)
SELECT
    *,
    amount - repeat_amount AS net_amount,
    row_number() OVER (ORDER BY amount DESC, group_id) AS rank_with,
    row_number() OVER (ORDER BY amount - repeat_amount DESC, group_id) AS rank_without
FROM sums
