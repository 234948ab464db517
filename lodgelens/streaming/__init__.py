"""Incremental (Structured Streaming) versions of the aggregations."""
