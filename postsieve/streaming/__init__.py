"""Structured Streaming jobs that incrementally update tables as files, mail and reports arrive."""
