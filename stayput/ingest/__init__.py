"""Data ingestion: CSV loads, raw logs, database extracts, data quality checks and PII encryption."""
