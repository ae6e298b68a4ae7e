"""Batch jobs, with one package per subject area.

In each package, `queries` runs the jobs against the tables in a data directory, the other modules
contain DataFrame transformations, and `sql/` holds equivalent reference queries for the tests.
"""
