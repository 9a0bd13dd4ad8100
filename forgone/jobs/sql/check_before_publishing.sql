WITH grid AS (
    SELECT unnest(['current', 'full_year', 'old_base']) AS edition, tax_year
    FROM (SELECT DISTINCT tax_year FROM stage_totals)
),
flags AS (
    SELECT
        edition, tax_year,
        s.first_month IS DISTINCT FROM c.first_month OR s.last_month IS DISTINCT FROM c.last_month
            AS stale_coverage,
        s.base_period IS DISTINCT FROM c.base_period OR s.base_index IS DISTINCT FROM c.base_index
            AS stale_base,
        coalesce(s.origin_index, 0) = 0 AS no_origin
    FROM grid
    LEFT JOIN factor_editions s USING (edition, tax_year)
    LEFT JOIN coverage_factors c USING (tax_year)
)
SELECT
    *,
    bool_and(NOT (stale_coverage OR stale_base OR no_origin)) OVER (PARTITION BY edition)
        AS can_publish
FROM flags
