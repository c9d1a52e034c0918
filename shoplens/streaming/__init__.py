"""Structured Streaming jobs over the landed feed, restartable from their checkpoints."""
