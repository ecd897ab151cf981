"""Structured Streaming jobs over the export rows."""
