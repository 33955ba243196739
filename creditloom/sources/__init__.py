"""Readers and writers for raw delimited files, Parquet directories and incrementally updated tables."""
