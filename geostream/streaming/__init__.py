"""Structured Streaming jobs: ingest, event-time windows, stateful operators."""
