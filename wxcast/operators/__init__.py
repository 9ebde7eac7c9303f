"""Reusable DataFrame operators: interpolation, as-of joins, windows, models."""
