WITH staged AS (
    SELECT 'totals' AS ledger, s.*, raw.industry_code AS raw_code
    FROM stage_totals s JOIN waiver_totals raw USING (file_name, record_no)
    UNION ALL BY NAME
    SELECT 'detail' AS ledger, s.*, raw.industry_code AS raw_code, first_file_name, first_record_no
    FROM stage_detail s
    JOIN waiver_detail raw USING (file_name, record_no)
    LEFT JOIN duplicate_rows USING (file_name, record_no)
)
SELECT
    left(entity_id, 8) AS group_id, tax_year, ledger, file_name, record_no, entity_id, amount,
    concat_ws(
        '|',
        if(first_record_no IS NOT NULL, 'repeated', NULL),
        if(amount < 0, 'negative', NULL),
        if(entity_id = '-3', 'sentinel', NULL),
        if(coalesce(trim(raw_code, ' ' || chr(160)), '') IN ('', '00000'), 'no_code', NULL)
    ) AS findings,
    legal_name, trade_name, industry_code, industry_desc, city, state_code,
    waiver_kind, benefit, tax, legal_basis, first_file_name, first_record_no
FROM staged SEMI JOIN dim_entity USING (entity_id)
