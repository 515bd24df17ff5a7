"""Result storage: Parquet and CSV outputs, catalog tables and versioned tables."""
