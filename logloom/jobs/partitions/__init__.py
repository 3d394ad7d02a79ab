"""Repartition a log and analyze how its keys distribute load across partitions."""
