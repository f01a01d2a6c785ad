"""Exact and approximate ranking metrics, and monitoring for deployed models."""
