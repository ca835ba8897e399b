"""Structured Streaming jobs over the comment feed and the corpus updates."""
