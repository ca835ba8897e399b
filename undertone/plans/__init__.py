"""Batch jobs that read stored input, apply operators and persist the results."""
