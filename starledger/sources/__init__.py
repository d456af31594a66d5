"""Readers and writers for Parquet, CSV, JSON, relational databases and incrementally updated tables."""
