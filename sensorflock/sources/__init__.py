"""Data sources for sensor readings: Parquet tables, text and CSV files, and message topics."""
