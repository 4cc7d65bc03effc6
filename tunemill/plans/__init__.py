"""Catalogue jobs and reports, built from the generic operators.

Each subpackage has a ``queries`` module whose functions take a SparkSession and a data directory
and return a DataFrame. Queries that write output use a scratch directory. To keep the output, call
the underlying jobs with your own paths.
"""
