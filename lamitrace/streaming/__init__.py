"""Structured Streaming jobs that keep cleaned and traced movements current."""
