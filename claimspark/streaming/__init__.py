"""Incremental and streaming ingestion: per-delivery merges into stored
tables and Structured Streaming over landed bundle files."""
