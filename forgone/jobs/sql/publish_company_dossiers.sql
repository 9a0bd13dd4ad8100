WITH years AS (
    SELECT
        group_id, tax_year,
        sum(amount) FILTER (ledger = 'totals') AS totals_amount,
        sum(amount) FILTER (ledger = 'detail') AS detail_amount,
        count(*) AS n_records,
        string_agg(DISTINCT file_name, '|' ORDER BY file_name) AS source_files,
        count(first_record_no) AS n_repeats,
        count(*) FILTER (ledger = 'detail' AND amount < 0) AS n_negative
    FROM dossier_records
    GROUP BY ALL
)
SELECT
    group_id, tax_year, group_name, sector, totals_amount, detail_amount,
    totals_amount::DOUBLE * factor AS real_amount, n_records, source_files, n_repeats, n_negative,
    totals_amount IS NULL OR detail_amount IS NULL OR totals_amount <> detail_amount
        OR n_repeats > 0 OR n_negative > 0 OR is_partial IS TRUE AS needs_caveat
FROM years JOIN group_sector_profile USING (group_id) LEFT JOIN coverage_factors USING (tax_year)
