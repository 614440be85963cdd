"""Structured Streaming jobs that keep the marts current as files and sales arrive."""
