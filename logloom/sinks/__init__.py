"""Idempotent sinks for tables and topic logs: replaying a batch has no effect."""
