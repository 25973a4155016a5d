"""Structured Streaming jobs that keep derived bar tables current as rows arrive."""
