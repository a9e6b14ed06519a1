"""Structured Streaming jobs over landed pages and schedule documents."""
