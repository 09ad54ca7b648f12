"""Structured Streaming jobs over the drop landing table."""
