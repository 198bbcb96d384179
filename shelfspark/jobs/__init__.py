"""Job entry points that take input tables and an output directory, write their results and log a summary.

Each job writes only to subdirectories with fixed names, and a rerun overwrites only those.
"""
