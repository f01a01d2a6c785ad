"""Compute, store, backfill and profile churn labels and point-in-time features."""
