"""Data sources and sinks: Parquet tables, scratch storage and databases."""
