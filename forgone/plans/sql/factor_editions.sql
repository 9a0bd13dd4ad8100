-- The inflation factors under both coverage rules and both as-of months.
WITH months AS (SELECT * FROM macro_observations WHERE series_name = 'prices'),
editions AS (
    SELECT *, unnest([
        {'edition': 'current', 'as_of': '202609', 'is_declared': true},
        {'edition': 'full_year', 'as_of': '202609', 'is_declared': false},
        {'edition': 'old_base', 'as_of': '202412', 'is_declared': true},
        {'edition': 'original', 'as_of': '202412', 'is_declared': false}
    ], recursive := true)
    FROM year_coverage
),
spans AS (
    SELECT
        edition, as_of, tax_year::INT AS tax_year,
        if(is_declared, first_month, 1) AS first_month,
        if(is_declared, last_month, 12) AS last_month
    FROM editions
)
SELECT
    edition, tax_year, first_month, last_month,
    NOT (first_month = 1 AND last_month = 12) AS is_partial,
    (SELECT max(period_code) FROM months WHERE obs_value > 0 AND period_code <= as_of)
        AS base_period,
    (SELECT arg_max(obs_value, period_code) FROM months
     WHERE obs_value > 0 AND period_code <= as_of) AS base_index,
    CASE WHEN NOT is_partial THEN annual_value
         WHEN 1 <= first_month AND first_month <= last_month AND last_month <= 12 THEN (
            SELECT avg(obs_value) FROM months m
            WHERE m.series_year = tax_year AND period_no BETWEEN first_month AND last_month
            HAVING count(*) = last_month - first_month + 1
         ) END AS origin_index,
    annual_value
FROM spans
LEFT JOIN annualize_series ON series_name = 'prices' AND series_year = tax_year
