"""Structured Streaming jobs: continuous ingestion, demand refresh, quarantine and fetch tracking."""
