"""Structured Streaming jobs over the raw imports."""
