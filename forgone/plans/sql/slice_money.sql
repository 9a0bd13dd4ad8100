SELECT * EXCLUDE (n_groups) FROM slice_measure
