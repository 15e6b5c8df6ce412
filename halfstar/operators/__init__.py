"""Reusable DataFrame transformations that are robust to data skew."""
