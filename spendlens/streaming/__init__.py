"""Structured Streaming jobs: billing ingest, spend aggregates, notification
views and continuous budget capping."""
