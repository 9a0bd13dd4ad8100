SELECT * FROM ledger_files
QUALIFY row_number()
    OVER (PARTITION BY file_name ORDER BY modified_at DESC NULLS LAST, download_id DESC) = 1
