"""Structured Streaming versions of the reaction cleaning and score aggregates."""
