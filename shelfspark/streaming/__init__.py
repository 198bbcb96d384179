"""Incremental table updates from live feeds using Structured Streaming."""
