"""Structured Streaming jobs for incoming account reports."""
