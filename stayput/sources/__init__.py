"""Data sources and sinks: Parquet tables, text and CSV files, and relational databases."""
