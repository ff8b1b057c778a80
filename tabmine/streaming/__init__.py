"""Structured Streaming jobs: topic publishing and exactly-once ingest."""
