"""I/O for Parquet tables, job metadata, staged CSV files and synthetic data."""
