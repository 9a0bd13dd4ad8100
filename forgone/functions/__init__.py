"""Column expressions, all evaluated inside the JVM.

Each builder takes column names, or any SQL expression text, and returns a Column.
"""
