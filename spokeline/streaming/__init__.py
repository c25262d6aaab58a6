"""Structured Streaming jobs over the station feeds: ingest, landing and streaming reports."""
