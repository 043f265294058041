"""I/O for Parquet and CSV tables, delivered files, serving tables and scratch storage."""
