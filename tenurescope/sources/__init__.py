"""Data I/O: declared schemas, Parquet, CSV, JDBC and atomically published tables."""
