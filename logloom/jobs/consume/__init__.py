"""Stream topics into tables or other logs with exactly-once semantics."""
