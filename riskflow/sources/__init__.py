"""Readers for CSV exports, chunk directories, staged files and the Parquet tables in a data directory."""
