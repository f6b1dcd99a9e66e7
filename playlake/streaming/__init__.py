"""Structured Streaming: topic sources, checkpointed ingest, live aggregates."""
