"""Data I/O: table schemas, CSV and Parquet readers, raw CSV parsing and table storage."""
