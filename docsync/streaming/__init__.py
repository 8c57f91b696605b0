"""Structured Streaming versions of the replication run and its running reports."""
