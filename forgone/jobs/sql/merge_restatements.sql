WITH stored AS (SELECT entity_id, tax_year, sum(amount) AS prior FROM stage_totals GROUP BY ALL),
stated AS (
    SELECT entity_id, tax_year, file_name, sum(amount) AS restated
    FROM accepted_download_records
    WHERE layout = 'totals'
    GROUP BY ALL
),
winners AS (
    SELECT stated.* FROM stated JOIN current_downloads USING (file_name)
    QUALIFY row_number() OVER (
        PARTITION BY entity_id, tax_year ORDER BY modified_at DESC NULLS LAST, download_id DESC
    ) = 1
)
SELECT
    entity_id, tax_year, coalesce(restated, prior) AS amount, prior AS prior_amount,
    file_name AS source_file,
    CASE WHEN restated IS NULL THEN 'untouched'
         WHEN prior IS NULL THEN 'inserted'
         WHEN restated <> prior THEN 'updated'
         ELSE 'confirmed' END AS outcome
FROM stored FULL JOIN winners USING (entity_id, tax_year)
