"""Batch jobs, each taking a Spark session, a data directory and an output directory.

A job publishes its tables as a single release of the :class:`forgone.sources.store.Store` at
``out_dir`` and returns its main result. If ``out_dir`` is omitted, it uses a new directory under
``spark.checkpoint.dir``. The ``sql`` directory defines the same results in plain SQL.
"""
