"""Idempotent writes to the system-of-record tables: current scores, score history and the action log."""
