"""Structured Streaming jobs that update tables incrementally as records and pages arrive."""
