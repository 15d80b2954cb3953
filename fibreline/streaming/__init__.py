"""Structured Streaming jobs that keep targets current as extracts land."""
