"""Scheduled jobs, each a sequence of idempotent steps that is safe to rerun after an interruption."""
