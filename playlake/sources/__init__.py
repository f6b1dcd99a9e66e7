"""Readers: inbound feeds, topic messages, lookups and stored tables."""
