"""Structured Streaming jobs that keep the parity answer up to date as lines arrive."""
