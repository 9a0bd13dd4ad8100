WITH counts AS (SELECT entity_id, count(*) AS n_records FROM stage_totals GROUP BY ALL)
SELECT
    entity_id, legal_name, trade_name, industry_code, city, state_code, n_records, total_amount,
    first_year, last_year
FROM dim_entity JOIN counts USING (entity_id)
