-- The places of the accepted records that restate a recipient's year, from the newest file that does.
SELECT layout, entity_id, tax_year, file_name, record_no
FROM accepted_download_records JOIN current_downloads USING (file_name)
QUALIFY rank() OVER (
    PARTITION BY layout, entity_id, tax_year ORDER BY modified_at DESC NULLS LAST, download_id DESC
) = 1
