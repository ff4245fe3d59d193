"""Data sources and sinks: Parquet tables, CSV files, message logs and databases."""
