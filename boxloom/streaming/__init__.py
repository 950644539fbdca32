"""Structured Streaming jobs: archive ingest and annotation edits as they arrive."""
