SELECT entity_key, tax_year, item_key, sum(amount) AS amount
FROM stage_detail d
JOIN dim_entity USING (entity_id)
JOIN dim_item i
    ON d.waiver_kind IS NOT DISTINCT FROM i.waiver_kind
    AND d.benefit IS NOT DISTINCT FROM i.benefit
    AND d.tax IS NOT DISTINCT FROM i.tax
    AND d.legal_basis IS NOT DISTINCT FROM i.legal_basis
GROUP BY ALL
