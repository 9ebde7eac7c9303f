"""Structured Streaming jobs over the file-announcement feed."""
