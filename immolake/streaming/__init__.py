"""Continuous forms of ingestion and cleaning, on Structured Streaming."""
