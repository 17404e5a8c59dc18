"""Incremental consumption of fetched pages with Structured Streaming."""
