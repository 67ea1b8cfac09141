"""Structured Streaming jobs over arriving sheet files and the weekly feed."""
