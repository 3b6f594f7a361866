"""Structured Streaming jobs: ingest, event-time window counts, leaderboards and detectors."""
