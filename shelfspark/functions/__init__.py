"""Scalar column functions built entirely from native Spark expressions."""
