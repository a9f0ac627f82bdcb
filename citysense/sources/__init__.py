"""Readers and writers: Parquet tables, CSV files, raw lines and message topics."""
