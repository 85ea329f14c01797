"""Structured Streaming jobs: refresh on new loads, and the incrementally maintained snapshot table."""
