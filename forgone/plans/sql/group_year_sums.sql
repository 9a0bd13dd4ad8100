SELECT left(entity_id, 8) AS group_id, tax_year, sum(amount) AS amount
FROM stage_totals
GROUP BY ALL
