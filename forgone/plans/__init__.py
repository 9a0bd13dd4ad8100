"""Predefined queries that take a SparkSession and a data directory and return a DataFrame.

They apply operators to the input tables through :class:`forgone.plans.ledger.Ledger` and
write no output. The ``sql`` directory contains their reference SQL implementations.
"""
