"""Continuous jobs built on Structured Streaming."""
