"""Structured Streaming jobs over the landing zone of detail fetches."""
