"""Structured Streaming jobs over the live position feed."""
