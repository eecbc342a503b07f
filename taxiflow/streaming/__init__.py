"""Structured Streaming versions of trip cleaning and zone demand counting."""
