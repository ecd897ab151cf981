"""Readers and writers: stored tables, CSV in the export dialect, documents."""
