"""Structured Streaming jobs over the login feed and incoming order lines."""
