"""Structured Streaming jobs: topic landing, event-time ingest, arrival-time upserts."""
