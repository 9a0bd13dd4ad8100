SELECT
    section_code, tax_year, section_name,
    sum(amount) AS amount, count(DISTINCT group_id) AS n_groups
FROM entity_year_view
GROUP BY ALL
