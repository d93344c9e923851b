"""Streaming ingestion, maintenance and serving of the 30-second metrics table."""
