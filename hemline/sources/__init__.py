"""Data I/O: explicit schemas, CSV and Parquet files, and persisted state."""
