"""Prepare training data for language models: filter, deduplicate, tokenize, archive, search.

Per-document operators are column functions, so they need no shuffle and preserve the other
columns. All other operators select only the columns they require.
"""
