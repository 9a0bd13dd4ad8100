WITH sums AS (
    SELECT group_id, sum(amount) AS amount FROM group_year_sums
    WHERE tax_year BETWEEN 2015 AND 2023
    GROUP BY group_id
)
SELECT
    row_number() OVER (ORDER BY amount DESC, group_id)::INT AS rank_no,
    group_id, group_name, n_entities, amount,
    amount::DOUBLE / nullif(sum(amount) OVER (), 0)::DOUBLE AS share
FROM sums JOIN dim_group USING (group_id)
QUALIFY rank_no <= 10
