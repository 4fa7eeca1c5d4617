"""Structured Streaming jobs over arriving dispatch records."""
