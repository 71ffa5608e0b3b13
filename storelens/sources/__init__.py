"""I/O for Parquet tables, CSV files, the catalog and scratch space."""
