"""Readers and writers for Parquet directories, the warehouse, lookup layouts and relational databases."""
