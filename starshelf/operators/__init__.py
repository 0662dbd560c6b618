"""Reusable DataFrame operations designed to handle data skew."""
