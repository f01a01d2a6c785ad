"""Structured Streaming jobs. Each accepts any streaming DataFrame and writes tables with exactly-once semantics."""
