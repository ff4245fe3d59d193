"""Structured Streaming consumers that update warehouse tables with exactly-once semantics."""
