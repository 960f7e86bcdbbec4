"""Incremental versions of the jobs on Structured Streaming, resumable from their checkpoints."""
