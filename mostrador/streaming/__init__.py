"""Structured Streaming jobs over landed order pages."""
