WITH additions AS (
    SELECT
        left(entity_id, 8) AS group_id,
        sum(if(starts_with(file_name, '2024'), amount, 0)) AS added_amount,
        CASE count(*) FILTER (starts_with(file_name, '2024'))
            WHEN 0 THEN 'untouched' WHEN count(*) THEN 'inserted' ELSE 'updated' END AS outcome
    FROM stage_totals
    GROUP BY 1
)
SELECT * FROM dim_group JOIN additions USING (group_id)
