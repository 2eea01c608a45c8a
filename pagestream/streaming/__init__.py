"""Checkpointed streaming ingestion and running counts."""
