"""Readers and writers for input tables, feed pages, CSV snapshots and the metric store."""
