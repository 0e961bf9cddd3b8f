"""NumPy and Arrow helpers that run inside Spark tasks on size-bounded batches of text."""
