"""Readers for the six inputs: Parquet tables, file streams, relational databases and gzip log folders."""
