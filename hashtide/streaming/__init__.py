"""Structured Streaming queries: the windowed count, sinks, merge and dedup."""
