"""Estimation samples, descriptive statistics and instruments."""
