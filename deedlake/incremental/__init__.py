"""Incremental updates to an existing lake, and comparisons between releases."""
