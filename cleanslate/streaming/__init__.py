"""Structured Streaming jobs over arriving rows, files and requests."""
