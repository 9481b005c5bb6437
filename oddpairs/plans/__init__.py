"""Composite jobs: parity answers, entry points, run requests, merges and reports."""
