"""Structured Streaming jobs over arriving source rows."""
