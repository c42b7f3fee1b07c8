"""Readers: Parquet tables, JSON-lines folders, CSV extracts, catalog tables and landed files."""
