SELECT entity_key, tax_year, sum(amount) AS amount
FROM stage_totals JOIN dim_entity USING (entity_id)
GROUP BY ALL
