"""Structured Streaming jobs over the trade feed with exactly-once batch commits."""
