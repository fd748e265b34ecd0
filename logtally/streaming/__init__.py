"""Structured Streaming jobs: follow the collector's JSON lines as they land."""
