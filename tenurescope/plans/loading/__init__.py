"""Warehouse ingestion, export and data quality checks."""
