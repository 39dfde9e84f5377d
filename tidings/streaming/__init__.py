"""Structured Streaming jobs: ingestion, topic-to-table, live scoring and counts."""
