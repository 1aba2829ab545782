"""Structured Streaming jobs over append-only tables, with replay-safe
sinks."""
