"""Structured Streaming jobs that incrementally update stored tables using the same rules as the batch jobs."""
