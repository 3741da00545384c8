"""Structured Streaming jobs over dump records as they land."""
