"""Structured Streaming jobs over the behaviour log and the scoring requests."""
