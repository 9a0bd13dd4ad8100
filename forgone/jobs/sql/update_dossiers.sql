-- After restatements, the yearly figures of all dossiers.
SELECT * FROM publish_company_dossiers
