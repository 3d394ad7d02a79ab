"""Column expressions for frames, payload formats, headers, positions and partitioners."""
