SELECT
    * EXCLUDE (edition, annual_value),
    base_index / nullif(origin_index, 0) AS factor,
    base_index / nullif(annual_value, 0) AS rebase_ratio
FROM factor_editions
WHERE edition = 'current'
