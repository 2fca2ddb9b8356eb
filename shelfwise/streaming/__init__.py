"""Structured Streaming jobs over the loan event feed."""
