"""Readers: Parquet tables with explicit schemas, and numbered lines of text files."""
