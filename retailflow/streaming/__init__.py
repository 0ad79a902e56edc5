"""Structured Streaming queries that incrementally update a dataset's tables."""
