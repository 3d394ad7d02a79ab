"""Check deliveries, offsets, traces and commits against the log."""
