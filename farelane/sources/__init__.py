"""I/O for dataset tables, CSV folders, Parquet tables and working folders."""
