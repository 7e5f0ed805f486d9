"""Structured Streaming jobs over the suspected-fraud call feed."""
