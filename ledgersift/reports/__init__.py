"""Datasets for the risk report, analysis charts and batch profile."""
