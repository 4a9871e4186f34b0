"""Structured Streaming jobs: landing the live feed, live features, scoring and fusion."""
