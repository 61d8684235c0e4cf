"""Structured Streaming jobs over the corrections stream and the landing folder."""
