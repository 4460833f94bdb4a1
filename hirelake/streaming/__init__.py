"""Structured Streaming jobs: incremental landing, loading and counts."""
