-- The records of the current downloads as lists of fields, each with its file's layout.
WITH decoded AS (
    SELECT file_name, array_to_string(
        [chr(('0x' || pair)::INT) FOR pair IN regexp_extract_all(hex(file_bytes), '..')], ''
    ) AS text
    FROM current_downloads
),
split_up AS (
    SELECT
        file_name,
        regexp_extract_all(replace(text, e'\r\n', e'\n'), '(?:"[^"]*"|[^"\n])+') AS records
    FROM decoded
),
numbered AS (
    SELECT file_name, unnest(records) AS record, generate_subscripts(records, 1) AS record_no
    FROM split_up
),
parsed AS (
    SELECT file_name, record_no, [
        if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(record || ';', '((?:"[^"]*"|[^";])*);', 1)
    ] AS fields
    FROM numbered
)
SELECT
    *,
    CASE first(fields) OVER (PARTITION BY file_name ORDER BY record_no)
        WHEN ['tax_year', 'entity_id', 'legal_name', 'trade_name', 'industry_code',
              'industry_desc', 'city', 'state_code', 'amount'] THEN 'totals'
        WHEN ['tax_year', 'entity_id', 'legal_name', 'trade_name', 'industry_code',
              'industry_desc', 'city', 'state_code', 'waiver_kind', 'benefit', 'legal_basis',
              'benefit_desc', 'tax', 'tax_form', 'amount'] THEN 'detail'
    END AS layout
FROM parsed
