"""Structured Streaming jobs over a change-log feed: ingestion, windowed counts, latest state, hot keys and watermark counts."""
