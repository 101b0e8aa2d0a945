"""Structured Streaming jobs: keyed upserts of bars and payloads, request answering,
and the incremental refresh of derived tables."""
