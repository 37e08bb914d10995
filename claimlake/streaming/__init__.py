"""Structured Streaming jobs that process claim files as they arrive."""
