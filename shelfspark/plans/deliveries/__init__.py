"""Delivered files: ingestion, auditing and merging into stored tables."""
