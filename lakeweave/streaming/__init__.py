"""Incremental jobs on Structured Streaming: file and topic ingestion with checkpoints,
and type-2 history maintained from a stream of loads."""
