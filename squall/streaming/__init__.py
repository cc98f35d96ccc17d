"""Structured Streaming versions of landing, curation and the hourly delay counts."""
