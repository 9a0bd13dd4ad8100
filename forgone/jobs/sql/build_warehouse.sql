WITH counted(table_name, n_rows, amount) AS (
    SELECT 'stage_totals', count(*), sum(amount) FROM stage_totals
    UNION ALL SELECT 'stage_detail', count(*), sum(amount) FROM stage_detail
    UNION ALL SELECT 'dim_industry', count(*), sum(total_amount) FROM dim_industry
    UNION ALL SELECT 'dim_entity', count(*), sum(total_amount) FROM dim_entity
    UNION ALL SELECT 'dim_group', count(*), sum(total_amount) FROM dim_group
    UNION ALL SELECT 'dim_item', count(*), sum(total_amount) FROM dim_item
    UNION ALL SELECT 'fact_entity_year', count(*), sum(amount) FROM fact_entity_year
    UNION ALL SELECT 'fact_item_year', count(*), sum(amount) FROM fact_item_year
    UNION ALL SELECT 'mart_year', count(*), sum(amount) FROM mart_year
    UNION ALL SELECT 'mart_section_year', count(*), sum(amount) FROM mart_section_year
    UNION ALL SELECT 'mart_state_year', count(*), sum(amount) FROM mart_state_year
    UNION ALL SELECT 'mart_item_year', count(*), sum(amount) FROM mart_item_year
    UNION ALL SELECT 'mart_mechanism_year', count(*), sum(amount) FROM mart_mechanism_year
    UNION ALL SELECT 'mart_section_mechanism', count(*), sum(amount) FROM mart_section_mechanism
    UNION ALL SELECT 'mart_group_year', count(*), sum(amount) FROM mart_group_year
)
SELECT table_name, n_rows, coalesce(amount, 0) AS amount FROM counted
UNION ALL
SELECT 'macro_' || series_name, count(annual_value), NULL FROM annualize_series GROUP BY ALL
