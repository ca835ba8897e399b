"""Readers and writers for input tables, text files, saved models and incremental results."""
