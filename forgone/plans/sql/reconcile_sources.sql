WITH detail AS (
    SELECT file_year, coalesce(entity_id, '') AS entity_id, sum(coalesce(value, 0)) AS detail_amount
    FROM valued_detail
    GROUP BY ALL
),
totals AS (
    SELECT file_year, coalesce(entity_id, '') AS entity_id, sum(coalesce(value, 0)) AS totals_amount
    FROM valued_totals
    GROUP BY ALL
)
SELECT
    file_year, entity_id, detail_amount, totals_amount,
    coalesce(detail_amount, 0) - coalesce(totals_amount, 0) AS difference,
    CASE WHEN detail_amount IS NULL THEN 'totals_only'
         WHEN totals_amount IS NULL THEN 'detail_only'
         WHEN abs(difference) >= 0.01 THEN 'differs'
         ELSE 'ok' END AS status
FROM detail FULL JOIN totals USING (file_year, entity_id)
