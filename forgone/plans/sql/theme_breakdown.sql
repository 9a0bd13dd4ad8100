WITH chosen AS (
    SELECT
        unnest([1, 2, 3]) AS depth, coalesce(map_value, 'Undetermined') AS theme, mechanism,
        legal_basis, amount
    FROM item_year_view
    LEFT JOIN label_maps ON map_name = 'mechanism_theme' AND map_key = mechanism
    WHERE tax_year = 2023 AND kind_short = 'Import duty'
),
nodes AS (
    SELECT
        depth, theme,
        if(depth >= 2, mechanism, '') AS mechanism,
        if(depth >= 3, coalesce(legal_basis, 'Unknown'), '') AS legal_basis,
        sum(amount) AS nominal_amount
    FROM chosen
    GROUP BY ALL
)
SELECT
    *,
    nominal_amount::DOUBLE * (SELECT factor FROM coverage_factors WHERE tax_year = 2023)
        AS real_amount,
    nominal_amount::DOUBLE / (SELECT nullif(sum(amount), 0)::DOUBLE FROM chosen WHERE depth = 1)
        AS share
FROM nodes
