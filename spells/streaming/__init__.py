"""Structured Streaming jobs over the live feed: daily extremes, waves, deduplication, latest readings, late rows."""
