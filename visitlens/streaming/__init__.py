"""Structured Streaming monitors over arriving visit rows."""
