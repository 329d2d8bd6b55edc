"""Structured Streaming jobs: files and replies converted as they arrive."""
