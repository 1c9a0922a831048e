"""Structured Streaming jobs. Each run processes the new data since its checkpoint, then stops."""
