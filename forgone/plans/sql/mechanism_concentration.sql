WITH sums AS (
    SELECT mechanism, tax_year, group_id, sum(amount) AS amount FROM item_year_view GROUP BY ALL
),
shares AS (
    SELECT
        *,
        amount::DOUBLE / nullif(sum(amount) OVER cell, 0)::DOUBLE AS share,
        row_number() OVER (cell ORDER BY amount DESC, group_id) AS place
    FROM sums JOIN dim_group USING (group_id)
    WINDOW cell AS (PARTITION BY mechanism, tax_year)
)
SELECT
    mechanism, tax_year, sum(amount) AS amount, count(*) AS n_groups,
    10000 * sum(share * share) AS hhi,
    sum(share) FILTER (place <= 10) AS share_top_ten,
    max(group_id) FILTER (place = 1) AS lead_group_id,
    max(group_name) FILTER (place = 1) AS lead_name,
    max(share) FILTER (place = 1) AS lead_share
FROM shares
GROUP BY mechanism, tax_year
