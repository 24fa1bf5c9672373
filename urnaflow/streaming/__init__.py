"""Streaming jobs over arriving log-file deliveries."""
