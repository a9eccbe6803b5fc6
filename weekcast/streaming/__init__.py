"""Structured Streaming jobs that keep stored tables up to date and can be stopped and restarted at any time."""
