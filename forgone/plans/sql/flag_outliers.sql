SELECT
    group_id, tax_year, group_name, section_code, amount, z_history, z_peer,
    CASE WHEN abs(z_history) >= 3.5 AND abs(z_peer) >= 3.5 THEN 'both'
         WHEN abs(z_history) >= 3.5 THEN 'history'
         WHEN abs(z_peer) >= 3.5 THEN 'peer' END AS reason
FROM mart_group_year JOIN dim_group USING (group_id)
WHERE reason IS NOT NULL
