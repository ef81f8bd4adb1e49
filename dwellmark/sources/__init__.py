"""Readers for Parquet tables, CSV extracts and file streams."""
