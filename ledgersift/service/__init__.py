"""Batch implementation of the scoring service: validate, conform and score requests, then build responses."""
