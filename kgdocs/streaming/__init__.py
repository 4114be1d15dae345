"""Structured Streaming jobs over the live update feed."""
