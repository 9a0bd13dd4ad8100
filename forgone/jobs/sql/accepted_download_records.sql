WITH cleaned AS (
    SELECT
        *,
        trim(tax_year, ' ' || chr(160)) AS year_text,
        replace(trim(amount, ' ' || chr(160)), ',', '.') AS amount_text
    FROM scan_with_lineage
)
SELECT
    file_name, record_no, layout, entity_id, year_text::INT AS tax_year,
    regexp_replace(amount_text, '(\.[0-9]{2})[0-9]+', '\1')::DECIMAL(20,2) AS amount
FROM cleaned
WHERE entity_id IS NOT NULL AND regexp_full_match(year_text, '[0-9]{4}')
    AND regexp_full_match(amount_text, '-?[0-9]{1,15}(\.[0-9]+)?')
