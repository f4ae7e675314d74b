"""Predefined jobs. Each takes a SparkSession and the input data directory, and returns a DataFrame.

Each ``*_sql`` module holds DuckDB reference queries for the expected output of the corresponding jobs.
"""
