"""Outputs: headed tab-separated files and versioned tables."""

__all__ = []
