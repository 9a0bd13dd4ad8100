SELECT
    item_key, tax_year, kind_short, benefit, tax, mechanism, legal_basis,
    sum(amount) AS amount, count(DISTINCT entity_key) AS n_entities
FROM item_year_view
GROUP BY ALL
