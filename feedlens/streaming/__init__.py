"""Structured Streaming forms of landing, bucket metrics and alerts."""
