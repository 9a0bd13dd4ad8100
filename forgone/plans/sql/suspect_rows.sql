WITH findings AS (
    SELECT 'negative' AS finding, * FROM valued_detail WHERE value < 0
    UNION ALL
    SELECT 'unreadable', * FROM valued_detail WHERE value IS NULL
    UNION ALL
    SELECT 'sentinel', * FROM valued_detail WHERE entity_id = '-3'
    UNION ALL
    SELECT 'no_code', * FROM valued_detail
    WHERE industry_code IS NULL OR trim(industry_code, ' ' || chr(160)) IN ('', '00000')
)
SELECT file_name, record_no, finding, file_year, entity_id, legal_name, value AS amount
FROM findings
