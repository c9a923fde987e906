"""Structured Streaming jobs that resume from a checkpoint and write each result exactly once."""
