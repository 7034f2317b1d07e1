"""Structured Streaming forms of the ingest and the live counters."""
