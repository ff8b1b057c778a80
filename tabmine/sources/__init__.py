"""Readers and writers: workload tables, delimited text, JSON lines, keyed tables."""
