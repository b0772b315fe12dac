"""Operators on DataFrames: first-per-key, dimensions, facts, audits and affinity."""
