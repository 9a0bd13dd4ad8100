"""Distributed implementations of operations whose naive form would overload a single task.

These utilities contain no ledger-specific logic. Each returns the same result as the naive form.
"""
