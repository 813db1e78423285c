"""Structured Streaming jobs: alerts, alert audit and continuously merged tables."""
