"""Continuous ingest of field messages with Structured Streaming."""
