WITH rest AS (
    SELECT
        real_amount, row_number() OVER (ORDER BY real_amount DESC, group_id) AS place,
        count(*) OVER () AS n_groups
    FROM group_real_totals WHERE group_id NOT IN ('invalid', '40712917', '52811536')
),
answers(request, keys, nominal_amount, real_amount) AS (
    SELECT 'top_groups_nominal', [rank_no::VARCHAR, group_id], amount, NULL::DOUBLE
    FROM top_groups_nominal
    UNION ALL
    SELECT 'search_groups', [search_text, group_id], total_amount, NULL FROM search_groups
    UNION ALL
    SELECT 'search_legal_bases', [search_text, legal_basis], amount, NULL FROM search_legal_bases
    UNION ALL
    SELECT 'slice_measure', [slice_name, tax_year::VARCHAR], nominal_amount, real_amount
    FROM slice_measure
    UNION ALL
    SELECT
        'theme_breakdown', [depth::VARCHAR, theme, mechanism, legal_basis],
        nominal_amount, real_amount
    FROM theme_breakdown
    UNION ALL
    SELECT 'flag_outliers', [group_id, tax_year::VARCHAR], amount, NULL FROM flag_outliers
    UNION ALL
    SELECT 'group_detail', [group_id, facet, facet_value], nominal_amount, real_amount
    FROM group_detail
    UNION ALL
    SELECT 'concentration_bands', [scenario, band_per_mille::VARCHAR], NULL, real_amount
    FROM concentration_bands WHERE scenario = 'all'
    UNION ALL
    SELECT
        'concentration_bands', ['without_chosen', band::VARCHAR], NULL,
        coalesce(sum(real_amount), 0)
    FROM (VALUES (1), (10), (50), (100)) bands(band)
    LEFT JOIN rest ON 1000 * (place - 1) < n_groups * band
    GROUP BY band
)
SELECT
    request, keys[1] AS key_a, keys[2] AS key_b,
    coalesce(keys[3], '') AS key_c, coalesce(keys[4], '') AS key_d, nominal_amount,
    real_amount / (SELECT nullif(rebase_ratio, 0) FROM coverage_factors WHERE tax_year = 2023)
        AS rebased_amount
FROM answers
