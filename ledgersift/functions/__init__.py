"""Helpers that build row-level Spark SQL expressions."""
