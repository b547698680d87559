"""Structured Streaming jobs that incrementally update ledgers and summary tables."""
