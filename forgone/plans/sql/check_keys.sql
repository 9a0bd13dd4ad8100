WITH keyed AS (
    SELECT 'stage_totals' AS table_name, [entity_id, tax_year::TEXT] AS parts, NULL AS dense_key
    FROM stage_totals
    UNION ALL
    SELECT 'stage_detail', [entity_id, tax_year::TEXT, waiver_kind, benefit, tax, legal_basis], NULL
    FROM stage_detail
    UNION ALL
    SELECT 'dim_entity', [entity_key::TEXT], entity_key FROM dim_entity
    UNION ALL
    SELECT 'dim_item', [item_key::TEXT], item_key FROM dim_item
    UNION ALL
    SELECT 'fact_item_year', [entity_key::TEXT, tax_year::TEXT, item_key::TEXT], NULL
    FROM fact_item_year
),
counted AS (SELECT *, count(*) AS n FROM keyed GROUP BY ALL),
listed AS (
    SELECT unnest(['stage_totals', 'stage_detail', 'dim_entity', 'dim_item', 'fact_item_year'])
        AS table_name
)
SELECT
    table_name,
    coalesce(sum(n), 0)::BIGINT AS n_rows,
    count(n) AS n_keys,
    count(*) FILTER (n > 1) AS n_repeated_keys,
    coalesce(max(n), 0) AS max_rows_per_key,
    coalesce(sum(n) FILTER (list_count(parts) < len(parts)), 0)::BIGINT AS n_null_rows,
    CASE WHEN starts_with(table_name, 'dim_') THEN
        n_rows = 0 OR (n_keys = n_rows AND min(dense_key) = 0 AND max(dense_key) = n_rows - 1)
    END AS is_contiguous,
    n_repeated_keys = 0 AND n_null_rows = 0 AND is_contiguous IS NOT FALSE AS ok
FROM listed LEFT JOIN counted USING (table_name)
GROUP BY table_name
