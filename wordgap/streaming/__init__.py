"""Restartable Structured Streaming jobs and their exactly-once changelog sink."""
