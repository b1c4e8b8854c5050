"""Structured Streaming forms of the web-activity loads."""
