"""Starmill loads a two-currency sales star schema with PySpark, audits it and reports on it."""

__version__ = "0.1.0"
