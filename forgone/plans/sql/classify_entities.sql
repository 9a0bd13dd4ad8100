SELECT * EXCLUDE (version) FROM classification_versions WHERE version = 'prefix_activity'
