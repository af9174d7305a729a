"""Structured Streaming versions of intake and the running counts."""
