"""Structured Streaming ingest and summary of delivered extract files."""
