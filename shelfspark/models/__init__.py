"""Demand models.

All row-level processing runs on executors. The driver collects only aggregates whose size depends on
the number of columns.
"""
