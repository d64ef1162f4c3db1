"""Readers and writers for source CSV files and staged Parquet tables."""
