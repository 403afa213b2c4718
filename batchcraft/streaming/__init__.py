"""Structured Streaming jobs over the shopping log."""
