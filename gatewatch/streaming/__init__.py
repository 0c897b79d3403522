"""Structured Streaming forms of the operators, with checkpointed state and idempotent sinks."""
