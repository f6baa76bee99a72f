"""Structured Streaming jobs: incremental quote ingest and page extraction."""
