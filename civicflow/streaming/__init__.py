"""Structured Streaming jobs: incremental ingest, the consistency monitor and metric streams."""
