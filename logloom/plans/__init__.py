"""Skew-resistant window and join strategies that spread hot keys across tasks."""
