"""Parquet storage for job outputs: scratch space, quarantine tables, versioned tables, upserts and exports."""
