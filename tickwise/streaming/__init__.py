"""Structured Streaming jobs: the live signal job and the result-log consumers."""
