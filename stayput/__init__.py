"""Subscription-churn prediction and retention jobs on Apache Spark."""

__version__ = "0.1.0"
