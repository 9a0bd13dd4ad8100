SELECT
    tax_year, reported.section_code AS reported_section, counted.section_code AS counted_section,
    count(DISTINCT entity_id) AS n_entities, sum(amount) AS amount
FROM stage_totals t
JOIN dim_entity e USING (entity_id)
JOIN dim_industry reported ON reported.industry_code = t.industry_code
JOIN dim_industry counted ON counted.industry_code = e.industry_code
WHERE reported_section <> counted_section
GROUP BY ALL
