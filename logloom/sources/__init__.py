"""Batch and streaming readers for logs, bookkeeping tables and brokers."""
