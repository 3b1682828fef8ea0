"""Structured Streaming jobs. Each takes a streaming DataFrame and folder and returns a ``Stream``."""
