-- The raw totals records that are in force once all restatements are merged.
WITH winners AS (SELECT * FROM winning_restatements WHERE layout = 'totals'),
replaced AS (SELECT * FROM stage_totals SEMI JOIN winners USING (entity_id, tax_year))
SELECT * FROM waiver_totals ANTI JOIN replaced USING (file_name, record_no)
UNION ALL BY NAME
SELECT * FROM scan_with_lineage SEMI JOIN winners USING (file_name, record_no)
