"""Structured Streaming jobs: bar ingest and event deduplication over landed files."""
