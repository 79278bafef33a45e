"""Structured Streaming jobs over the scorer's log."""
