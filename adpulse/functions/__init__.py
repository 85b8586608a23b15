"""Shared column expressions: ad labels, exact arithmetic and statistics."""
