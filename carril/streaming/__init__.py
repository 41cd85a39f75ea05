"""Structured Streaming jobs: arriving-file ingestion and change-feed application."""
