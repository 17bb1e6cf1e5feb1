"""Structured Streaming jobs for the water-sensor feed."""
