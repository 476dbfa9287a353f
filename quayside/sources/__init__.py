"""Data sources: Parquet tables, staged files, REST API responses and Spark event logs."""
