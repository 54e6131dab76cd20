"""Batch jobs.

Each module contains DataFrame transformations, and jobs that take ``(spark, data_dir)`` and apply them to a directory
of input tables. A matching ``*_sql`` module provides equivalent DuckDB reference queries for the tests.
"""
