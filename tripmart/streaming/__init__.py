"""Structured Streaming jobs that incrementally update stored tables.

These jobs never drop late data, so they cannot use watermarks to bound their state. State that
grows with trip volume is instead stored in date-partitioned tables, and each micro-batch reads
only the partitions it affects. Each job takes a streaming DataFrame from any source and a database,
which also holds its checkpoint, and returns the running query.
"""
