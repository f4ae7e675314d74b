"""Prepare text corpora for training: filtering, deduplication, scoring, tokenisation and packing.

Nothing else in the library depends on this package.
"""
