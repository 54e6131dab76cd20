"""Structured Streaming jobs that incrementally update tables as plays, charting data and feed pages arrive."""
