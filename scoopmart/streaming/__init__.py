"""Structured Streaming jobs that update stored metrics without dropping late data."""
