"""Structured Streaming entry points: landing-folder ingest and arrival de-duplication."""
