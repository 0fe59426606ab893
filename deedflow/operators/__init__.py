"""Reusable DataFrame steps. Each takes a DataFrame and returns a DataFrame."""
