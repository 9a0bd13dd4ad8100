WITH layouts AS (SELECT file_name, layout FROM download_records WHERE record_no = 1)
SELECT
    file_name,
    coalesce(layouts.layout, 'rejected') AS layout,
    count(record_no) AS n_records,
    count(*) FILTER (is_malformed) AS n_malformed,
    count(*) FILTER (NOT is_malformed AND a.amount IS NULL) AS n_unreadable,
    count(a.amount) AS n_accepted,
    coalesce(sum(a.amount), 0) AS amount
FROM current_downloads
LEFT JOIN layouts USING (file_name)
LEFT JOIN scan_with_lineage USING (file_name)
LEFT JOIN accepted_download_records a USING (file_name, record_no)
GROUP BY ALL
