"""Structured Streaming jobs that keep the star current as till lines arrive."""
