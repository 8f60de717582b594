"""Structured Streaming versions of ingest and the running trip aggregates."""
