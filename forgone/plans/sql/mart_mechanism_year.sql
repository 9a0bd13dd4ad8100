SELECT mechanism, tax_year, sum(amount) AS amount, count(DISTINCT group_id) AS n_groups
FROM item_year_view
GROUP BY ALL
