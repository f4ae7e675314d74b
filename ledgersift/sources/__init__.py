"""Schemas, readers, writers and the loaders that turn raw input into transactions."""
