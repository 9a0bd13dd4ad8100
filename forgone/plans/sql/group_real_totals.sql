WITH priced AS (
    SELECT
        if(regexp_full_match(entity_id, '[0-9]{14}'), left(entity_id, 8), 'invalid') AS group_id,
        entity_id, tax_year, amount, factor
    FROM stage_totals JOIN coverage_factors USING (tax_year)
    WHERE factor IS NOT NULL
),
yearly AS (SELECT group_id, tax_year, factor, sum(amount) AS amount FROM priced GROUP BY ALL),
members AS (SELECT group_id, count(DISTINCT entity_id) AS n_entities FROM priced GROUP BY ALL)
SELECT
    group_id, n_entities, sum(amount) AS nominal_amount,
    sum(amount::DOUBLE * factor ORDER BY tax_year) AS real_amount
FROM yearly JOIN members USING (group_id)
GROUP BY ALL
