"""Structured Streaming consumers and the buffers they persist between micro-batches.

State is kept in tables rather than the state store. The state store sends all rows for a key to one task,
whereas a micro-batch that joins its input with a table can split a hot key like any batch job.
"""
