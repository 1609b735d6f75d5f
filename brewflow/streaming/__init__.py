"""Structured Streaming jobs: one source, an archive query and a stats query."""
