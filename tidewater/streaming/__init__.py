"""Structured Streaming jobs with durable progress (checkpointed offsets and state)."""
