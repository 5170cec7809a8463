"""Structured Streaming jobs and their checkpoints."""
