"""Structured Streaming jobs: file sources, checkpointed state, exactly-once sinks."""
