"""Predefined queries over a directory of input tables.

Each subpackage has a ``queries`` module whose public functions take a session and the directory.
Jobs write any output files to a scratch directory. Where a query can be expressed in plain SQL,
the equivalent is in ``<query>.sql`` next to the code.
"""
