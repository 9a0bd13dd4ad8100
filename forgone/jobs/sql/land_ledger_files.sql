WITH counts AS (
    SELECT file_name, count(*) AS n_downloads, count(DISTINCT file_bytes) AS n_versions
    FROM ledger_files
    GROUP BY file_name
)
SELECT
    file_name, download_id, modified_at, fetched_at, octet_length(file_bytes) AS n_bytes,
    sha256(file_bytes) AS sha256, n_downloads, n_versions
FROM current_downloads JOIN counts USING (file_name)
