WITH records AS (
    SELECT
        tax_year, mechanism, amount,
        try_cast(regexp_extract(file_name, '^[0-9]{4}') AS INT) > tax_year AS is_late
    FROM stage_detail d JOIN dim_item i
        ON d.waiver_kind IS NOT DISTINCT FROM i.waiver_kind
        AND d.benefit IS NOT DISTINCT FROM i.benefit
        AND d.tax IS NOT DISTINCT FROM i.tax
        AND d.legal_basis IS NOT DISTINCT FROM i.legal_basis
)
SELECT
    tax_year, mechanism, count(*) AS n_records, sum(amount) AS amount,
    count(*) FILTER (is_late) AS n_late, sum(if(is_late, amount, 0)) AS late_amount
FROM records
GROUP BY ALL
