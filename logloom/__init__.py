"""Logloom: produce, consume, reorder and audit partitioned logs with Spark."""

__version__ = "0.1.0"
