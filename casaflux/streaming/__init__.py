"""Structured Streaming jobs over responses and page views as they land."""
