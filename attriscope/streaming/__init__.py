"""Structured Streaming jobs that keep the current-employee tables up to date."""
