"""Incremental ingestion, model upkeep and classification on Structured Streaming."""
