"""Structured Streaming jobs: ingestion, scoring, monitoring, labels and online learning."""
