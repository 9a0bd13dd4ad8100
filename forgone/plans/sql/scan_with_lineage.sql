WITH checked AS (
    SELECT
        *,
        len(fields) <> if(layout = 'detail', 15, 9) AS is_malformed,
        if(is_malformed, NULL, [nullif(field, '') FOR field IN fields]) AS f,
        if(layout = 'detail', f, NULL) AS d
    FROM download_records
    WHERE layout IS NOT NULL AND record_no > 1
)
SELECT
    file_name, record_no, layout, is_malformed,
    f[1] AS tax_year, f[2] AS entity_id, f[3] AS legal_name, f[4] AS trade_name,
    f[5] AS industry_code, f[6] AS industry_desc, f[7] AS city, f[8] AS state_code,
    d[9] AS waiver_kind, d[10] AS benefit, d[11] AS legal_basis, d[12] AS benefit_desc,
    d[13] AS tax, d[14] AS tax_form, f[-1] AS amount
FROM checked
