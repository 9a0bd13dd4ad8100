SELECT
    (SELECT count(*) FROM dim_entity) AS n_entities,
    (SELECT count(*) FROM dim_group) AS n_groups,
    (SELECT count(*) FROM dim_industry) AS n_codes,
    (SELECT count(*) FROM dim_item) AS n_items,
    (SELECT count(*) FROM entity_year_view) AS n_entity_years,
    (SELECT count(*) FROM fact_item_year) AS n_item_years,
    (SELECT count(DISTINCT legal_basis) FROM dim_item) AS n_legal_bases,
    (SELECT count(DISTINCT mechanism) FROM dim_item) AS n_mechanisms,
    (SELECT count(DISTINCT sector) FROM classify_entities) AS n_sectors,
    (SELECT min(tax_year) FROM stage_totals) AS first_year,
    (SELECT max(tax_year) FROM stage_totals) AS last_year
