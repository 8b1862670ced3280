"""Readers and writers: raw log lines, stored web pages, JSON, CSV and Parquet."""
