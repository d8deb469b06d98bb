"""Schemas, readers and writers of the event logs and derived tables."""
