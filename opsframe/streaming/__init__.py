"""Structured Streaming jobs. Each keeps its progress in a checkpoint, so a
restart resumes after the last committed micro-batch without loss or repeats."""
