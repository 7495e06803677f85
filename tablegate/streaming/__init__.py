"""Structured Streaming versions of the validation and load jobs."""
