"""Structured Streaming versions of the ingest and accounting jobs."""
