"""NumPy and Arrow helpers for processing record batches within a Spark task."""
