"""Structured Streaming jobs that incrementally update stored tables as raw data arrives."""
