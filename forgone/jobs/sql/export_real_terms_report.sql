WITH totals AS (
    SELECT
        coalesce(sum(nominal_amount), 0) AS total_nominal,
        coalesce(sum(real_amount), 0) AS total_real,
        coalesce(sum(real_amount) FILTER (group_id = 'invalid'), 0) AS invalid_real,
        count(*) FILTER (group_id <> 'invalid') AS n_groups,
        count(*) FILTER (group_id <> 'invalid' AND real_amount < 0) AS n_negative,
        coalesce(sum(real_amount) FILTER (group_id <> 'invalid' AND real_amount < 0), 0)
            AS negative_real,
        (n_groups + 99) // 100 AS n_top_percent
    FROM group_real_totals
)
SELECT
    *,
    100 * (SELECT coalesce(sum(real_amount), 0) FROM ranked_real_totals WHERE place <= 10)
        / nullif(total_real, 0) AS pct_top_ten,
    100 * (SELECT coalesce(sum(real_amount), 0) FROM ranked_real_totals WHERE place <= 100)
        / nullif(total_real, 0) AS pct_top_hundred,
    100 * (SELECT coalesce(sum(real_amount), 0) FROM ranked_real_totals
           WHERE place <= n_top_percent) / nullif(total_real, 0) AS pct_top_percent
FROM totals
