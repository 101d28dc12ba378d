"""Batch queries and jobs, each a function taking a SparkSession and the input data directory.

Each module has a companion ``*_sql`` module with equivalent DuckDB reference queries for the tests.
"""
