"""Perfume market analytics on Spark: from fetched pages and raw snapshots to features, tables and reports."""

__version__ = "0.1.0"
