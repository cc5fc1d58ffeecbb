"""Structured Streaming jobs over arriving interaction files."""
