"""Structured Streaming jobs that score, encode and aggregate incoming records."""
