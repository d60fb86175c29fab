"""Structured Streaming jobs that incrementally update the data layers and resume from checkpoints."""
