"""Structured Streaming jobs that maintain tables as rows arrive."""
