"""Structured Streaming versions of the marts and the raw ingest."""
