"""Structured Streaming jobs: running flight and word counts with checkpointed state."""
