"""Ledger business logic, implemented as DataFrame transformations.

Operators don't read or write tables. Their arguments follow these naming conventions:

``totals``, ``detail``
    Staged ledger records.
``amounts``
    Rows with ``entity_id``, ``tax_year`` and ``amount``, at any grain.
``entities``
    One row per establishment, with its latest attributes and lifetime total.
``entity_years``
    One row per establishment and year, with the establishment's attributes and section.
``item_amounts``
    Like ``entity_years``, but further split by attributes of the legal provision.
``factors``
    One row per year, with the inflation factor that converts its amounts to base-period prices.
"""
