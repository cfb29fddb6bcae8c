"""Structured Streaming jobs that incrementally update the same tables as the batch jobs."""
