"""Readers and writers: CSV extracts, Parquet datasets and JSON lines."""
