SELECT * FROM reconcile_sources WHERE status <> 'ok'
