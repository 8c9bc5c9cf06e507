"""Readers and writers for Parquet tables, delivered workbooks and JSON files, and SQL databases."""
