SELECT
    file_year,
    CASE WHEN entity_id IS NULL OR entity_id = '' THEN 'no_entity_id'
         WHEN year_no IS NULL THEN 'unreadable_year'
         WHEN value IS NULL THEN 'unreadable_amount'
         WHEN entity_key IS NULL THEN 'unknown_entity'
         ELSE 'loaded' END AS fate,
    count(*) AS n_records,
    coalesce(sum(value), 0) AS amount
FROM valued_detail LEFT JOIN dim_entity USING (entity_id)
GROUP BY ALL
