"""Batch jobs: each reads from a warehouse, applies operators, commits the result and reports."""
