"""Structured Streaming jobs over the growing tick log and the feed captures."""
