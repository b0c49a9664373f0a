"""Incrementally maintained marts fed by Structured Streaming."""
