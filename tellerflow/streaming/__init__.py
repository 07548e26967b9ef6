"""Structured Streaming versions of ingestion, staging and import metrics."""
