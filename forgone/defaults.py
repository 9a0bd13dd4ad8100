"""Default reporting settings for the jobs, which callers can override."""

LEDGER_YEARS = range(2015, 2025)
"""Tax years that the ledgers are expected to cover."""

FULL_YEARS = range(2015, 2024)
"""Tax years whose ledgers cover all twelve months."""

REPORT_YEAR = 2023
"""The year used for comparisons with public spending and company earnings."""

AS_OF_MONTH = "202609"
"""Index levels after this month are projections and are never used as a price base."""

EARLIER_AS_OF_MONTH = "202412"
"""The as-of month of the previous data release."""

UNKNOWN = "Unknown"
"""Placeholder for a missing description, benefit, tax or legal basis."""

UNIDENTIFIED = "Unidentified"
"""Fallback activity and sector for recipients that match no classification rule."""

RULE_VERSION = "2026-09-17.2"
"""The version of the classification rules, recorded in published outputs."""

EXTRACTED_ON = "2026-09-17"
"""The date on which the published source files were downloaded."""

EXCLUDED_GROUPS = ("40712917", "52811536")
"""Company groups excluded from the dashboard's second concentration view."""
