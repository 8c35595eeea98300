"""Structured Streaming jobs that incrementally update decision and monitoring tables."""
