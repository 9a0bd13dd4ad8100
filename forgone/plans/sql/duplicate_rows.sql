SELECT
    file_name, record_no, file_year, entity_id,
    row_number() OVER copies AS occurrence,
    first(file_name) OVER copies AS first_file_name,
    first(record_no) OVER copies AS first_record_no,
    value AS amount
FROM valued_detail d
WINDOW copies AS (
    PARTITION BY [coalesce(field, '') FOR field IN [
        file_year, tax_year, entity_id, legal_name, trade_name, industry_code, industry_desc, city,
        state_code, waiver_kind, benefit, legal_basis, benefit_desc, tax, tax_form, d.amount
    ]]
    ORDER BY file_name, record_no
)
QUALIFY occurrence > 1
