WITH factors AS (
    SELECT tax_year, edition, base_index / nullif(origin_index, 0) AS factor FROM factor_editions
)
SELECT
    tax_year, nominal_amount,
    nominal_amount::DOUBLE * max(f.factor) FILTER (edition = 'original') AS real_before,
    nominal_amount::DOUBLE * max(f.factor) FILTER (edition = 'old_base') AS real_revised,
    nominal_amount::DOUBLE * max(f.factor) FILTER (edition = 'current') AS real_after,
    real_revised - real_before AS coverage_effect,
    real_after - real_revised AS base_effect,
    real_after - real_before AS difference
FROM annual_real_series LEFT JOIN factors f USING (tax_year)
GROUP BY tax_year, nominal_amount
