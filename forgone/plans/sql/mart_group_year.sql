SELECT
    group_id, tax_year, amount, section_code,
    coalesce(map_value, 'Unknown') AS section_name,
    row_number() OVER (PARTITION BY tax_year ORDER BY amount DESC, group_id) AS rank_year,
    amount::DOUBLE / nullif(sum(amount) OVER (PARTITION BY tax_year), 0)::DOUBLE AS share_year,
    amount::DOUBLE / nullif(sum(amount) OVER (PARTITION BY tax_year, section_code), 0)::DOUBLE
        AS share_section_year,
    lag(amount) OVER (PARTITION BY group_id ORDER BY tax_year) AS prev_amount,
    amount - prev_amount AS delta,
    CASE WHEN prev_amount > 0 THEN delta::DOUBLE / prev_amount::DOUBLE END AS pct_change,
    tax_year = min(tax_year) OVER (PARTITION BY group_id) AND tax_year > 2015 AS is_debut,
    n_years, z_history, z_peer
FROM robust_z_peers
JOIN robust_z_history USING (group_id, tax_year, amount)
LEFT JOIN label_maps ON map_name = 'section_name' AND map_key = section_code
