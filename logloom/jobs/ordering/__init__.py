"""Reorder typed events by event time or sequence number, and size the reorder buffers."""
