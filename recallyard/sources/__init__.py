"""I/O for CSV feeds, Parquet tables and the shared scratch directory."""
