"""Analytics for ledgers of tax waivers and other public benefits, on Apache Spark."""

__version__ = "0.2.0"
