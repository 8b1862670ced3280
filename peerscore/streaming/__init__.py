"""Continuous ingestion of raw match-log files with Structured Streaming."""
