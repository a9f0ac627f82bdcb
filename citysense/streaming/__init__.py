"""Structured Streaming jobs over the feed topic: monitors, archive and running aggregates."""
