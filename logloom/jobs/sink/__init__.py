"""Jobs that write topics to document collections."""
