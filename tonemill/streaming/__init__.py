"""Structured Streaming jobs for scoring, monitoring, ingestion and continuous learning."""
