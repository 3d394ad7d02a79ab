"""Publish outbox messages and request bodies to a topic log."""
