"""Structured Streaming: micro-batch tables, ingest streams, and continuously maintained labels, positions and transitions."""
