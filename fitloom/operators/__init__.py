"""Reusable DataFrame transformations that handle skewed keys and high-cardinality dictionaries."""
