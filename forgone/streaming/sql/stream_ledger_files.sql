SELECT
    layout, tax_year, count(DISTINCT file_name) AS n_files, count(*) AS n_records,
    sum(amount) AS amount
FROM accepted_download_records
GROUP BY ALL
