"""Structured Streaming jobs: readings, peer features and scoring files as they land."""
