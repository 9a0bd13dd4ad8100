SELECT
    group_id,
    arg_max(legal_name, (total_amount, -entity_key)) AS group_name,
    arg_max(industry_code, (total_amount, -entity_key)) AS industry_code,
    arg_max(state_code, (total_amount, -entity_key)) AS state_code,
    arg_max(city, (total_amount, -entity_key)) AS city,
    count(*) AS n_entities,
    sum(total_amount) AS total_amount,
    min(first_year) AS first_year,
    max(last_year) AS last_year
FROM dim_entity
GROUP BY group_id
