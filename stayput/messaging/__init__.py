"""Personalized messages grounded in the help corpus: passages, encoders, retrieval, composition and guardrails."""
