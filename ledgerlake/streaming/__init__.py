"""Structured Streaming jobs: incremental landing loads, streaming scoring and counts."""
