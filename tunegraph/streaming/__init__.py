"""Structured Streaming versions of the cleaning and edge jobs."""
