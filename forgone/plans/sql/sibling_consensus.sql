SELECT * EXCLUDE (version) FROM consensus_versions WHERE version = 'prefix_activity'
