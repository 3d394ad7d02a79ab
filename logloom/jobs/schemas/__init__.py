"""Jobs that register schemas, compare schema versions and report schema usage by topic."""
