WITH sums AS (
    SELECT
        left(entity_id, 8) AS group_id, tax_year,
        sum(prior_amount) AS amount_before, sum(amount) AS amount_after,
        amount_after - coalesce(amount_before, 0) AS delta,
        count(*) FILTER (outcome IN ('updated', 'inserted')) AS n_changed
    FROM merge_restatements GROUP BY 1, 2
)
SELECT
    *,
    CASE WHEN amount_before IS NOT NULL THEN row_number() OVER (
        PARTITION BY tax_year ORDER BY amount_before DESC NULLS LAST, group_id
    ) END AS rank_before,
    row_number() OVER (PARTITION BY tax_year ORDER BY amount_after DESC, group_id) AS rank_after,
    rank_before - rank_after AS rank_gain,
    coalesce(sum(amount_before) OVER (PARTITION BY tax_year), 0) AS year_before,
    sum(amount_after) OVER (PARTITION BY tax_year) AS year_after
FROM sums
