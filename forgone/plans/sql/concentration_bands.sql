WITH scenarios AS (
    SELECT
        scenario, skipped,
        (SELECT count(*) FROM ranked_real_totals WHERE place > skipped) AS n_groups,
        (SELECT coalesce(sum(real_amount), 0) FROM ranked_real_totals WHERE place > skipped)
        + (SELECT coalesce(sum(real_amount), 0) FROM group_real_totals WHERE group_id = 'invalid')
            AS total_real
    FROM (VALUES ('all', 0), ('without_largest', 1)) AS listed(scenario, skipped)
),
bands AS (SELECT *, unnest([1, 10, 50, 100]) AS band_per_mille FROM scenarios),
sized AS (SELECT *, (n_groups * band_per_mille + 999) // 1000 AS n_top FROM bands),
summed AS (
    SELECT
        scenario, band_per_mille, n_groups, total_real, n_top,
        (SELECT coalesce(sum(real_amount), 0) FROM ranked_real_totals
         WHERE place > skipped AND place <= skipped + n_top) AS real_amount
    FROM sized
)
SELECT
    *,
    100 * n_top / nullif(n_groups, 0) AS pct_groups,
    100 * real_amount / nullif(total_real, 0) AS pct_amount
FROM summed
