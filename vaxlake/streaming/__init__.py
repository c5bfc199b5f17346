"""Structured Streaming versions of the row-wise builders and dose counters."""
