"""Structured Streaming jobs over the message feed."""
