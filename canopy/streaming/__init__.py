"""Structured Streaming versions of ingestion, scoring and confusion counts."""
