"""Structured Streaming monitors over the log topic and their retry-safe sinks."""
