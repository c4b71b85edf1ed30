"""Incremental versions of the jobs on Structured Streaming, restartable after a stop."""
