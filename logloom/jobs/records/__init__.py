"""Decode, validate and rewrite the records stored in a log."""
