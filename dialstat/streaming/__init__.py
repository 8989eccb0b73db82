"""Structured Streaming versions of call cleaning, rollups and activation dates."""
