"""Structured Streaming jobs over delivered rating lines."""
