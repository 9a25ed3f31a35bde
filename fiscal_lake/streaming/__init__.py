"""Structured Streaming jobs: arriving bronze files to silver and fact, landed pages to records."""
