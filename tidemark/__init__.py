"""tidemark: event-time analytics on Spark.

Composable DataFrame operators and ready-made jobs for behaviour exports,
web access logs, login attempts and order life-cycle events: text ingest with
quarantine, sliding-window counts, per-window leaderboards, failed-login
detectors and create-to-pay matching with timeouts, on batch tables and on
Structured Streaming sources.
"""

__version__ = "0.1.0"
