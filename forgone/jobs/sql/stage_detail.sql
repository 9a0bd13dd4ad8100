SELECT
    file_name, record_no, year_no AS tax_year, entity_id,
    nullif(trim(waiver_kind, ' ' || chr(160)), '') AS waiver_kind,
    nullif(trim(benefit, ' ' || chr(160)), '') AS benefit,
    nullif(trim(tax, ' ' || chr(160)), '') AS tax,
    nullif(trim(legal_basis, ' ' || chr(160)), '') AS legal_basis,
    value AS amount
FROM valued_detail
WHERE entity_id <> '' AND year_no IS NOT NULL AND value IS NOT NULL
