"""Structured Streaming jobs that process the available landed data and resume from their checkpoints."""
