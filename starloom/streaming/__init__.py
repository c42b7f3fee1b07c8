"""Structured Streaming versions of the log ingest and of the outer sales summary."""
