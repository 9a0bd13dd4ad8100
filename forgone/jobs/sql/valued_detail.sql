-- Every raw detail record with its file year, and its year and value where they are readable.
SELECT
    *,
    left(file_name, 4) AS file_year,
    trim(tax_year, ' ' || chr(160)) AS year_text,
    replace(trim(amount, ' ' || chr(160)), ',', '.') AS amount_text,
    CASE WHEN regexp_full_match(year_text, '[0-9]{4}') THEN year_text::INT END AS year_no,
    CASE WHEN regexp_full_match(amount_text, '-?[0-9]{1,15}(\.[0-9]+)?')
         THEN regexp_replace(amount_text, '(\.[0-9]{2})[0-9]+', '\1')::DECIMAL(20,2) END AS value
FROM waiver_detail
