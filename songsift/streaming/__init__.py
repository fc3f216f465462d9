"""Structured Streaming jobs over classification requests."""
