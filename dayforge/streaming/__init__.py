"""Structured Streaming jobs: landing chunks as they arrive, and counts kept current."""
