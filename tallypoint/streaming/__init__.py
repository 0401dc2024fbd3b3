"""Structured Streaming jobs that incrementally update stored results with exactly-once semantics."""
