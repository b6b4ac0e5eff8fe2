"""Readers and writers for Parquet tables, CSV files, raw feeds and persisted job state."""
